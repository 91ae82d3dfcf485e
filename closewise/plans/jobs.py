"""Jobs of the close, one per published result.  Each takes (spark, folder) and, if wanted, the settings of the close.

`folder` holds the landed input tables as Parquet (see closewise.sources.tables).
Jobs that publish tables write them under a fresh run folder inside the output
root (the session setting `spark.closewise.outputDir`, else the session's
checkpoint folder) and return the published table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.functions.frames import union_all
from closewise.operators import audit as A
from closewise.operators import export as X
from closewise.operators import reconcile as R
from closewise.operators import remedies as RM
from closewise.operators import repair as RP
from closewise.plans.batch import Batch
from closewise.settings import Settings
from closewise.sources.published import Publisher

def _batch(spark: SparkSession, folder: str, settings: Settings | None = None) -> Batch:
    return Batch.load(spark, folder, settings)


# ---- routing and landing ------------------------------------------------------------

def build_manifest(spark, folder, settings=None):
    """Route every file for both pipelines; layout, company, data sheet, header row, rows, status."""
    b = _batch(spark, folder, settings)
    return Publisher(spark).write(b.manifest, "manifest", ["pipeline"])


def conform_receipts(spark, folder, settings=None):
    """Every data row of a receipt file as one receipt of raw canonical fields."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.manifest, "manifest", ["pipeline"])
    p.write(b.file_columns, "file_columns")
    return p.write(b.receipts, "receipts", ["file_id"])


def file_columns(spark, folder, settings=None):
    """Each validated file's header columns and the receipt fields they feed."""
    return _batch(spark, folder, settings).file_columns


def load_product_lookup(spark, folder, settings=None):
    """Each workbook's product to business-line lookup from its mapping sheet."""
    return _batch(spark, folder, settings).product_lookup


def sample_rows(spark, folder, settings=None):
    """The first five data rows of every receipt file."""
    from closewise.operators.receipts import sample_rows as top
    return top(_batch(spark, folder, settings).conformed_rows)


def profile_sources(spark, folder, settings=None):
    """Size, sheets, first-sheet shape and routed company of every uploaded file."""
    return _batch(spark, folder, settings).source_profile


def compare_resends(spark, folder, settings=None):
    """Data-row counts of files uploaded twice under one name."""
    return _batch(spark, folder, settings).resends


# ---- reconciliation --------------------------------------------------------------------

def scan_ledger(spark, folder, settings=None):
    """Typed ledger lines of every month sheet of the ledger workbooks."""
    return _batch(spark, folder, settings).ledger_lines


def ledger_totals(spark, folder, settings=None):
    """Ledger commission totals per company, month and account class, with sub-accounts."""
    return _batch(spark, folder, settings).ledger_totals


def extract_statement_amounts(spark, folder, settings=None):
    """January and February commission income read from PDF statement text."""
    return _batch(spark, folder, settings).statement_amounts


def derive_period(spark, folder, settings=None):
    """The accounting month of every sales row by its file's month rule."""
    return _batch(spark, folder, settings).derive_period


def conform_sales(spark, folder, settings=None):
    """Every sales row of the seven layouts as company, month, income and ceded commission."""
    return _batch(spark, folder, settings).conform_sales


def unmapped_company_codes(spark, folder, settings=None):
    """Consolidated-file company codes matching no company, with the rows each drops."""
    return _batch(spark, folder, settings).unmapped_codes


def aggregate_commissions(spark, folder, settings=None):
    """Income, ceded commission and receipts per sales file, company and month."""
    return _batch(spark, folder, settings).commissions


def source_precedence(spark, folder, settings=None):
    """Commission rows left after individual files override the consolidated file."""
    return _batch(spark, folder, settings).kept_commissions


def merged_commissions(spark, folder, settings=None):
    """One commission figure per company and month."""
    return _batch(spark, folder, settings).merged


def ingest_manifest(spark, folder, settings=None):
    """Per sales file: status, receipts extracted, months and companies found."""
    return _batch(spark, folder, settings).ingest_manifest


def _require_statistics(b: Batch) -> None:
    if not b.merged_close.take(1):
        raise RuntimeError("no sales statistics of the close were extracted from any file")


def reconcile_commissions(spark, folder, settings=None):
    """The month-end close: graded and explained items per company, month and class."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.manifest, "manifest", ["pipeline"])     # first, as it tells why there may be no statistics
    _require_statistics(b)
    return p.write(b.items, "recon_items")


def reconcile_chosen_months(spark, folder, months=(dt.date(2025, 11, 1), dt.date(2025, 12, 1))):
    """The close of the given months (first days), by default November and December 2025."""
    return reconcile_commissions(spark, folder, Settings(close_periods=tuple(months)))


def reconcile_summary(spark, folder, settings=None):
    """One-row summary of the close."""
    return _batch(spark, folder, settings).recon_summary


def explain_variance(spark, folder, settings=None):
    """Reason code and explanation of every reconciliation item."""
    return R.explain_variance(_batch(spark, folder, settings).items_full)


def recon_labels(spark, folder, settings=None):
    """Month and account labels of the items and the six-item preview."""
    b = _batch(spark, folder, settings)
    return R.labels(b.items, b.s)


def reconcile_all_periods(spark, folder, settings=None):
    """The reconciliation over every month in the data."""
    b = _batch(spark, folder, settings)
    _require_statistics(b)
    items = b.items_all_periods_full.select(*R.ITEM_COLUMNS)
    return Publisher(spark).write(items, "recon_items_all_periods", ["period"])


def reconcile_logged(spark, folder, settings=None):
    """The close with its source profile, audit and digest; returns the item preview."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.manifest, "manifest", ["pipeline"])
    _require_statistics(b)
    items = p.write(b.items, "recon_items")
    p.write(b.recon_summary, "recon_summary")
    p.write(b.source_profile, "source_profile")
    checks = p.write(b.reconciliation_checks, "recon_checks")
    p.write(A.verdict(checks), "recon_verdict")
    p.write(A.suite_summary(checks), "recon_suites")
    p.write(A.digest(b.all_checks), "audit_digest")
    return items.filter(F.col("id") <= b.s.preview_items)


def reconcile_text_amounts(spark, folder, settings=None):
    """The close with sales amounts typed as text read as numbers, beside the close as it was."""
    return _batch(spark, folder, settings).typed_amount_items


def reconcile_from_statements_only(spark, folder, settings=None):
    """Items of companies that report only through statements, with the ledger's later bookings."""
    return _batch(spark, folder, settings).statement_only_items


def carry_forward_differences(spark, folder, settings=None):
    """Differences carried from month to month, so late bookings clear themselves and old ones stay visible."""
    return _batch(spark, folder, settings).carried_differences


def double_counted_resends(spark, folder, settings=None):
    """Commissions counted twice because a file repeats another one's content."""
    return _batch(spark, folder, settings).double_counted


def income_by_business_line(spark, folder, settings=None):
    """Commissions of the sales files per company, month and business line."""
    return _batch(spark, folder, settings).business_lines


def restate_close(spark, folder, settings=None):
    """The close with the balances booked after the ledger's export; returns the items that these change.

    Publishes all restated items and the updates that were posted.
    """
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.posted_updates, "posted_updates")
    p.write(b.restated_items, "restated_items")
    return b.restated_differences


def trace_sales_rows(spark, folder, settings=None):
    """Every row of the sales files: counted in the close or lost, why, and with how much commission."""
    return _batch(spark, folder, settings).traced_rows


def missing_reports(spark, folder, settings=None):
    """Companies that still owe a sales file for a month of the close."""
    return _batch(spark, folder, settings).missing_reports


def compare_consolidated(spark, folder, settings=None):
    """Consolidated commission figures against the brokers' own files."""
    return _batch(spark, folder, settings).consolidated_differences


# ---- validation --------------------------------------------------------------------------

def validate_receipts(spark, folder, settings=None):
    """Findings of the whole rule catalogue for every receipt file."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.manifest, "manifest", ["pipeline"])
    p.write(b.violations, "violations", ["rule"])
    return p.write(b.findings, "findings")


def rule_violations(spark, folder, settings=None):
    """Every receipt breaking a row rule, with the offending value."""
    return Publisher(spark).write(_batch(spark, folder, settings).violations, "violations", ["rule"])


def classify_tax_ids(spark, folder, settings=None):
    """Every receipt's tax id classified, with the corrected id where one exists."""
    return _batch(spark, folder, settings).tax_classes


def file_scorecard(spark, folder, settings=None):
    """Rows, columns, findings per bucket and share clean of every validated file."""
    return _batch(spark, folder, settings).file_scorecard


def batch_scorecard(spark, folder, settings=None):
    """Totals of the file scorecards of the batch."""
    return _batch(spark, folder, settings).batch_scorecard


def finding_digest(spark, folder, settings=None):
    """Coded finding counts per validated file."""
    return _batch(spark, folder, settings).finding_digest


def _named(job, name: str, doc: str):
    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


def _rule(rule: int):
    def job(spark, folder, settings=None):
        return _batch(spark, folder, settings).rule_findings(rule)
    return _named(job, f"rule_{rule}", f"Findings of catalogue rule {rule} in every receipt file.")


dq_unmapped_product = _rule(1)
dq_unknown_insurer = _rule(2)
dq_missing_columns = _rule(4)
dq_numeric_category = _rule(5)
dq_misplaced_field = _rule(6)
dq_missing_tax_id = _rule(7)
dq_invalid_tax_id = _rule(8)
dq_number_format = _rule(9)
dq_low_commission = _rule(10)
dq_commission_identity = _rule(11)
dq_zero_commission = _rule(13)
dq_bad_date = _rule(15)
dq_duplicate_receipt = _rule(17)
dq_cancel_before_issue = _rule(18)
dq_whitespace = _rule(19)
dq_out_of_period = _rule(20)


def validate_logged(spark, folder, settings=None):
    """Validation with scorecards, source profile, audit and digest; returns the finding digest."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.manifest, "manifest", ["pipeline"])
    p.write(b.violations, "violations", ["rule"])
    p.write(b.findings, "findings")
    p.write(b.file_scorecard, "file_scorecards")
    p.write(b.batch_scorecard, "batch_scorecard")
    p.write(b.source_profile, "source_profile")
    checks = p.write(b.validation_checks, "validation_checks")
    p.write(A.verdict(checks), "validation_verdict")
    p.write(A.suite_summary(checks), "validation_suites")
    p.write(A.digest(b.all_checks), "audit_digest")
    return b.finding_digest


def propose_mappings(spark, folder, settings=None):
    """A business line for each unmapped product and a catalogue name for each unknown insurer."""
    return _batch(spark, folder, settings).mapping_proposals


def invalid_tax_ids_by_class(spark, folder, settings=None):
    """Each file's invalid tax ids per error class, with an example and its correction."""
    return RM.invalid_tax_ids(_batch(spark, folder, settings).tax_classes)


def repaired_revalidation(spark, folder, settings=None):
    """Findings that remain or newly appear once the automatic repairs have run."""
    return _batch(spark, folder, settings).remaining_findings


def finding_remedies(spark, folder, settings=None):
    """A remedy for every finding, and who must act on what the repairs leave of it."""
    return _batch(spark, folder, settings).remedies


def pair_snapshots(spark, folder, settings=None):
    """Each cumulative snapshot paired with the previous month's."""
    return _batch(spark, folder, settings).snapshot_pairs


def compare_snapshots(spark, folder, settings=None):
    """Snapshots that shrink or barely grow."""
    return _batch(spark, folder, settings).snapshot_issues


def snapshot_receipt_changes(spark, folder, settings=None):
    """Receipts that vanished, appeared or changed premium between consecutive snapshots."""
    return _batch(spark, folder, settings).snapshot_changes


# ---- repair and notices ----------------------------------------------------------------------

def repair_receipts(spark, folder, settings=None):
    """Automatic repairs of every receipt file; applied and remaining counts per file and fix."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    p.write(b.repaired_receipts, "repaired_receipts", ["file_id"])
    changes = p.write(b.changes, "changes", ["fix"])
    return RP.repair_summary(changes, b.receipt_counts)


def normalize_receipts(spark, folder, settings=None):
    """The repaired receipts as one typed table with the group's names."""
    return Publisher(spark).write(_batch(spark, folder, settings).normalized_receipts, "normalized_receipts")


def _fix(name: str):
    def job(spark, folder, settings=None):
        return RP.fix_rows(_batch(spark, folder, settings).changes, name)
    return _named(job, name, f"Cells changed or left unfixable by the {name} repair.")


fix_whitespace = _fix("fix_whitespace")
fix_tax_ids = _fix("fix_tax_ids")
fix_number_format = _fix("fix_number_format")
fix_commission_identity = _fix("fix_commission_identity")
fix_dates = _fix("fix_dates")


def correction_summary(spark, folder, settings=None):
    """Batch totals of the repair run."""
    return _batch(spark, folder, settings).correction_summary


def select_manual_findings(spark, folder, settings=None):
    """Findings a broker must act on, in notice order, with the text to send."""
    return _batch(spark, folder, settings).manual_findings


def broker_notices(spark, folder, settings=None):
    """One notice per validated file; nothing is sent."""
    b = _batch(spark, folder, settings)
    return Publisher(spark).write(b.notices, "notices")


# ---- audits ------------------------------------------------------------------------------------

def _checks(select, name: str):
    def job(spark, folder, settings=None):
        return select(_batch(spark, folder, settings)).select(*A.CHECK_COLUMNS)
    return _named(job, name, f"Audit check rows: {name}.")


def _recon_check(*names):
    return _checks(lambda b: b.reconciliation_checks.filter(F.col("check").isin(*names)), names[0])


def _valid_check(*names):
    return _checks(lambda b: b.validation_checks.filter(F.col("check").isin(*names)), names[0])


audit_failed_sources = _recon_check("failed_sources")
audit_empty_sources = _recon_check("empty_sources")
audit_has_items = _recon_check("has_items")
audit_no_ledger = _recon_check("no_ledger")
audit_ledger_only = _recon_check("ledger_only")
audit_similar_companies = _recon_check("similar_companies")
audit_pct = _recon_check("pct")
audit_status = _recon_check("status")
audit_outliers = _recon_check("outliers")
audit_control_total = _recon_check("control_total")
audit_periods = _recon_check("periods_missing", "periods_extra")
audit_company_periods = _recon_check("company_periods")
audit_failed_validation = _valid_check("failed_validation")
audit_record_volume = _valid_check("record_volume")
audit_finding_totals = _valid_check("error_totals", "warning_totals")
audit_rule_coverage = _valid_check("rule_fired", "rules_not_fired", "rule_coverage")
audit_rows_preserved = _valid_check("rows_preserved")
audit_correction_volume = _valid_check("correction_volume")
audit_notice_coverage = _valid_check("notice_coverage")
audit_notice_content = _valid_check("notice_body", "notice_subject")


def audit_reconciliation(spark, folder, settings=None):
    """Reconciliation checks and the overall verdict of the close."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    checks = p.write(b.reconciliation_checks, "recon_checks")
    p.write(A.suite_summary(checks), "recon_suites")
    return A.verdict(checks)


def audit_validation(spark, folder, settings=None):
    """Validation, repair and notice checks and their overall verdict."""
    b = _batch(spark, folder, settings)
    p = Publisher(spark)
    checks = p.write(b.validation_checks, "validation_checks")
    p.write(A.suite_summary(checks), "validation_suites")
    return A.verdict(checks)


def audit_suite_summary(spark, folder, settings=None):
    """Checks run, passed, warned and failed per suite, both audits together."""
    return A.suite_summary(_batch(spark, folder, settings).all_checks)


def audit_digest(spark, folder, settings=None):
    """Each suite's non-passing checks, or one passed-out-of-total line."""
    return A.digest(_batch(spark, folder, settings).all_checks)


# ---- export --------------------------------------------------------------------------------------

def export_results_json(spark, folder, settings=None):
    """Items, findings and notices as JSON documents, one JSON-lines folder per kind."""
    b = _batch(spark, folder, settings)
    docs = union_all([
        X.documents(b.items, "recon_item", F.col("id")),
        X.documents(b.findings, "finding", F.concat_ws(":", F.col("file_id").cast("string"),
                                                        F.col("id").cast("string"))),
        X.documents(b.notices, "notice", F.col("file_id")),
    ])
    p = Publisher(spark)
    docs = p.write(docs, "documents")
    X.write_documents(docs, p.path("json"))
    return docs


def compare_row_counts(spark, folder, settings=None):
    """Receipts per file before and after repair; every file must keep its rows."""
    from closewise.operators.profile import compare_row_counts as counts
    b = _batch(spark, folder, settings)
    return counts(b.receipts, b.repaired_receipts, ["file_id"]).withColumnRenamed("rows_a", "rows_conformed") \
        .withColumnRenamed("rows_b", "rows_repaired")


def ledger_without_statistics(spark, folder, settings=None):
    """Ledger balances of the close that no sales file reports, so no item shows them."""
    b = _batch(spark, folder, settings)
    return R.ledger_without_statistics(b.ledger_close, b.merged_close, b.s)
