"""One close, built lazily: every intermediate table of both pipelines.

A `Batch` wraps the input tables and settings and exposes each intermediate
result as a cached DataFrame, so a job that needs several of them (a summary,
its audit, the audit digest) reuses one plan for each shared step and Spark
reuses the shuffles of identical sub-plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.functions.frames import materialize, union_all
from closewise.functions.text import fold
from closewise.operators import audit as A
from closewise.operators import coverage as CV
from closewise.operators import headers as H
from closewise.operators import normalize as NR
from closewise.operators import notices as N
from closewise.operators import profile as P
from closewise.operators import proposals as PR
from closewise.operators import remedies as RM
from closewise.operators import repair as RP
from closewise.operators import resends as RS
from closewise.operators import snapshots as SN
from closewise.operators import receipts as RC
from closewise.operators import reconcile as R
from closewise.operators import rules as DQ
from closewise.operators import scorecards as SC
from closewise.operators import routing
from closewise.operators import sales as S
from closewise.settings import Settings
from closewise.sources import ledger as L
from closewise.sources import lookups as LK
from closewise.sources import statements as ST
from closewise.sources.published import Publisher
from closewise.sources.tables import Inputs

# Columns that the rules need besides those that a repair looks at.
RULE_COLUMNS = ("number_check", "date_check", "expected", "n_columns", "missing_expected", "pos_product_exact",
                "pos_company_code", "type_is_tipo")


class Batch:
    def __init__(self, inputs: Inputs, settings: Settings | None = None):
        self.inputs = inputs
        self.s = settings or Settings()

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings | None = None) -> "Batch":
        return cls(Inputs.load(spark, folder), settings)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    # ---- landing --------------------------------------------------------
    @cached_property
    def rows(self) -> DataFrame:
        """Sheet rows as landed.  Replays are exact copies; each reader drops them after choosing its rows."""
        return self.inputs.sheet_rows.select("file_id", "sheet", "row_no", "cells", "cell_types")

    @cached_property
    def lines(self) -> DataFrame:
        return self.inputs.statement_lines.dropDuplicates(["file_id", "line_no"])

    @cached_property
    def statement_counts(self) -> DataFrame:
        return self.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))

    # ---- routing ----------------------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        return routing.route_files(self.inputs.inbox_files, self.inputs.file_routes)

    @cached_property
    def manifest_raw(self) -> DataFrame:
        return materialize(routing.manifest(self.inputs.inbox_files, self.routes, self.statement_counts))

    @cached_property
    def sheets(self) -> DataFrame:
        return materialize(routing.data_sheets(self.manifest_raw))

    @cached_property
    def data(self) -> DataFrame:
        return routing.data_rows(self.rows, self.sheets)

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(routing.header_rows(self.rows, self.sheets))

    @cached_property
    def manifest(self) -> DataFrame:
        return routing.manifest_table(self.manifest_raw, routing.row_counts(self.data))

    def manifest_of(self, pipeline: str) -> DataFrame:
        return self.manifest_raw.filter(F.col("pipeline") == pipeline)

    # ---- reconciliation -----------------------------------------------------
    @cached_property
    def sales_spec(self) -> DataFrame:
        hdr = self.headers.filter((F.col("pipeline") == "reconcile") & F.col("layout").isin(*routing.SALES_LAYOUTS))
        return materialize(H.sales_spec(hdr, self.inputs.column_map, routing.SALES_LAYOUTS))

    @cached_property
    def sales_rows(self) -> DataFrame:
        rows = self.data.filter((F.col("pipeline") == "reconcile") & F.col("layout").isin(*routing.SALES_LAYOUTS))
        return S.with_spec(rows, self.sales_spec)

    @cached_property
    def period_rules(self) -> DataFrame:
        return materialize(S.period_rules(self.sales_rows))

    @cached_property
    def derive_period(self) -> DataFrame:
        return S.derive_period(self.sales_rows, self.period_rules, self.s.years)

    @cached_property
    def sales_measures(self) -> DataFrame:
        return S.measures(self.sales_rows, self.period_rules, self.s.years)

    @cached_property
    def company_codes(self) -> DataFrame:
        return S.company_codes(self.inputs.companies)

    @cached_property
    def file_company(self) -> DataFrame:
        return materialize(S.route_companies(self.manifest_of("reconcile"), self.inputs.companies))

    @cached_property
    def conform_sales(self) -> DataFrame:
        return S.conform_sales(self.sales_measures, self.company_codes, self.file_company)

    @cached_property
    def unmapped_codes(self) -> DataFrame:
        return S.unmapped_codes(self.sales_measures, self.inputs.companies)

    @cached_property
    def statement_amounts(self) -> DataFrame:
        files = (self.manifest_of("reconcile").filter(F.col("layout") == routing.STATEMENT)
                 .select("file_id").join(self.file_company, "file_id")
                 .select("file_id", F.col("route_company").alias("company")))
        return materialize(ST.statement_amounts(self.lines, files, self.s.statement_periods))

    @cached_property
    def commissions(self) -> DataFrame:
        return materialize(S.aggregate_commissions(self.sales_measures, self.company_codes, self.file_company,
                                       self.statement_amounts))

    @cached_property
    def kept_commissions(self) -> DataFrame:
        return R.source_precedence(self.commissions)

    @cached_property
    def resent_files(self) -> DataFrame:
        """Files that repeat the content of an earlier upload."""
        ok = self.manifest_of("reconcile").filter(F.col("status") == "ok")
        sheets = self.sheets.filter((F.col("pipeline") == "reconcile") & F.col("layout").isin(*routing.SALES_LAYOUTS))
        return RS.resends(RS.sheet_fingerprints(self.rows, sheets),
                          RS.statement_fingerprints(self.lines, ok.filter(F.col("layout") == routing.STATEMENT)),
                          self.inputs.inbox_files)

    @cached_property
    def double_counted(self) -> DataFrame:
        return RS.double_counted(self.resent_files, self.kept_commissions)

    @cached_property
    def business_lines(self) -> DataFrame:
        return S.by_business_line(self.sales_measures, self.company_codes, self.file_company, self.kept_commissions,
                                  self.product_lookup, LK.usual_lines(self.product_lookup, F.col("product")))

    @cached_property
    def merged(self) -> DataFrame:
        return R.merged_commissions(self.kept_commissions)

    @cached_property
    def close_periods(self):
        return S.close_dates(self.s.close_periods)

    @cached_property
    def merged_close(self) -> DataFrame:
        return self.merged.filter(F.array_contains(self.close_periods, F.col("period")))

    @cached_property
    def ledger_lines(self) -> DataFrame:
        files = (self.manifest_of("reconcile")
                 .filter((F.col("layout") == routing.LEDGER) & F.col("sheet_names").isNotNull())
                 .select("file_id"))
        return L.scan_ledger(self.rows, files)

    @cached_property
    def ledger_totals(self) -> DataFrame:
        return materialize(R.ledger_totals(self.ledger_lines, self.s))

    @cached_property
    def ledger_close(self) -> DataFrame:
        return self.ledger_totals.filter(F.array_contains(self.close_periods, F.col("period")))

    @cached_property
    def carried_differences(self) -> DataFrame:
        return R.carry_forward(self.merged, self.ledger_totals, self.s)

    @cached_property
    def statement_only_items(self) -> DataFrame:
        """Items of companies that report only through statements, against a ledger with all later bookings."""
        figures = R.statement_only_figures(self.statement_amounts, self.commissions)
        return R.rounded(R.raw_items(figures, self.updated_totals, self.s))

    @cached_property
    def posted_updates(self) -> DataFrame:
        """Commission balances of the close booked after the ledger was exported, each once."""
        updates = R.commission_lines(L.scan_updates(self.inputs.ledger_updates), self.s)
        return updates.filter(F.array_contains(self.close_periods, F.col("period")))

    @cached_property
    def updated_totals(self) -> DataFrame:
        """Ledger totals with all later bookings."""
        booked = ["company", "period", "account", "period_balance"]
        lines = self.ledger_lines.select(*booked).unionByName(
            L.scan_updates(self.inputs.ledger_updates).select(*booked))
        return materialize(R.ledger_totals(lines, self.s))

    @cached_property
    def restated_items(self) -> DataFrame:
        """Items of the close against the ledger with all later bookings."""
        return R.items(R.raw_items(self.merged_close, self.updated_totals, self.s), self.s).select(*R.ITEM_COLUMNS)

    @cached_property
    def restated_differences(self) -> DataFrame:
        return R.restated(R.compared(self.merged_close, self.ledger_close, self.s),
                          R.compared(self.merged_close, self.updated_totals, self.s), self.posted_updates)

    @cached_property
    def traced_rows(self) -> DataFrame:
        return S.trace_rows(self.sales_measures, self.company_codes, self.file_company, self.kept_commissions,
                            self.close_periods)

    @cached_property
    def missing_reports(self) -> DataFrame:
        m = self.manifest_of("reconcile")
        covered = materialize(CV.covered_months(m, self.commissions, self.statement_amounts))
        return CV.missing_reports(self.inputs.companies, self.inputs.file_routes, m, covered, self.commissions,
                                  self.ledger_totals, self.close_periods, self.s)

    @cached_property
    def consolidated_differences(self) -> DataFrame:
        return CV.compare_consolidated(self.commissions, self.resent_files, self.statement_amounts, self.s)

    @cached_property
    def typed_amount_items(self) -> DataFrame:
        """Items of the close as it is and with amounts read that sales files hold as text."""
        read = S.measures(self.sales_rows, self.period_rules, self.s.years, read_typed=True)
        commissions = S.aggregate_commissions(read, self.company_codes, self.file_company, self.statement_amounts)
        merged = R.merged_commissions(R.source_precedence(materialize(commissions)))
        after = merged.filter(F.array_contains(self.close_periods, F.col("period")))
        return R.compare_readings(R.compared(self.merged_close, self.ledger_close, self.s),
                                  R.compared(after, self.ledger_close, self.s), self.s)

    @cached_property
    def items_full(self) -> DataFrame:
        """Items of the close with their explanation columns."""
        return materialize(R.items(R.raw_items(self.merged_close, self.ledger_close, self.s), self.s))

    @cached_property
    def items(self) -> DataFrame:
        return self.items_full.select(*R.ITEM_COLUMNS)

    @cached_property
    def items_all_periods_full(self) -> DataFrame:
        return materialize(R.items(R.raw_items(self.merged, self.ledger_totals, self.s), self.s))

    @cached_property
    def ledger_companies(self) -> DataFrame:
        return R.ledger_companies(self.ledger_lines, self.close_periods)

    @cached_property
    def recon_summary(self) -> DataFrame:
        return R.summary(self.items, self.merged_close, self.ledger_companies, self.s)

    # ---- validation ---------------------------------------------------------
    @cached_property
    def receipt_files(self) -> DataFrame:
        """Files whose validate route has layout 'receipt', any status."""
        return self.manifest_of("validate").filter(F.col("layout") == routing.RECEIPT)

    @cached_property
    def validated_files(self) -> DataFrame:
        """Ids of files with validate status ok."""
        return self.manifest_of("validate").filter(F.col("status") == "ok").select("file_id")

    @cached_property
    def expected_headers(self) -> list[str]:
        return H.expected_headers(self.inputs.column_map)

    @cached_property
    def receipt_headers(self) -> DataFrame:
        return self.headers.filter((F.col("pipeline") == "validate") & (F.col("layout") == routing.RECEIPT))

    @cached_property
    def receipt_spec(self) -> DataFrame:
        return materialize(H.receipt_spec(self.receipt_headers, self.inputs.column_map, self.expected_headers))

    @cached_property
    def file_columns(self) -> DataFrame:
        return H.file_columns(self.receipt_spec, self.receipt_headers, self.inputs.column_map)

    @cached_property
    def conformed_rows(self) -> DataFrame:
        """Receipts straight from the landed rows, for jobs that read them once."""
        data = self.data.filter((F.col("pipeline") == "validate") & (F.col("layout") == routing.RECEIPT))
        return RC.receipt_rows(data, self.receipt_spec)

    @cached_property
    def receipt_rows(self) -> DataFrame:
        """The same receipts, written once: every rule and repair reads only its columns of this table.

        In a job that runs rules, it is the table of `checks`.
        """
        if "checks" in self.__dict__:
            return self.checks
        return Publisher(self.spark).write(self.conformed_rows, "receipt_rows")

    @cached_property
    def receipts(self) -> DataFrame:
        return RC.conform_receipts(self.conformed_rows)

    @cached_property
    def receipt_counts(self) -> DataFrame:
        return materialize(self.receipt_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows")))

    @cached_property
    def lookup_columns(self) -> DataFrame:
        return materialize(LK.lookup_columns(self.rows, LK.lookup_sheets(self.inputs.inbox_files)))

    @cached_property
    def product_lookup(self) -> DataFrame:
        return LK.product_lookup(self.rows, self.lookup_columns)

    @cached_property
    def lookup_files(self) -> DataFrame:
        return self.lookup_columns.select("file_id").distinct()

    @cached_property
    def checks(self) -> DataFrame:
        """The receipts with what the rules found in each, written once, so that no rule looks at a receipt again.

        A job that runs rules asks for this table before `receipt_rows`.
        """
        if "receipt_rows" in self.__dict__:
            return self._checks(self.receipt_rows)
        return Publisher(self.spark).write(self._checks(self.conformed_rows), "receipt_rows")

    def _checks(self, rows: DataFrame) -> DataFrame:
        return DQ.checks(rows, min(self.s.close_periods), self.s.close_end)

    @cached_property
    def rule_counts(self) -> DataFrame:
        return materialize(DQ.per_file(self.checks))

    def _findings(self, rows: DataFrame, checks: DataFrame, counts: DataFrame) -> DataFrame:
        """Findings of all rules over `rows`."""
        return materialize(DQ.findings([
            DQ.unmapped_products(rows, self.product_lookup, self.lookup_files),
            DQ.unknown_insurers(rows, self.inputs.insurers), DQ.missing_columns(self.receipt_spec),
            DQ.numeric_types(rows), DQ.bad_dates(checks), DQ.duplicates(checks), *DQ.count_rules(counts, checks)]))

    @cached_property
    def findings_full(self) -> DataFrame:
        checks = self.checks
        return self._findings(checks, checks, self.rule_counts)

    @cached_property
    def findings_after_repair(self) -> DataFrame:
        return self._findings(self.revised_rows, self.revised_rows, materialize(DQ.per_file(self.revised_rows)))

    @cached_property
    def remaining_findings(self) -> DataFrame:
        return materialize(RM.remaining_findings(self.findings_full, self.findings_after_repair))

    @cached_property
    def remedies(self) -> DataFrame:
        return RM.remedies(self.findings_full, self.remaining_findings, self.manual_findings)

    @cached_property
    def mapping_proposals(self) -> DataFrame:
        lookup = materialize(self.product_lookup)
        return PR.propose_mappings(
            DQ.unmapped_product_values(self.conformed_rows, lookup, self.lookup_files),
            materialize(DQ.unknown_insurer_values(self.conformed_rows, self.inputs.insurers)),
            LK.usual_lines(lookup, fold(F.col("product"))), self.inputs.insurers)

    def rule_findings(self, rule: int) -> DataFrame:
        return self.findings_full.filter(F.col("rule") == rule).select(*DQ.FINDING_COLUMNS)

    @cached_property
    def findings(self) -> DataFrame:
        return self.findings_full.select("file_id", "id", "rule", "bucket", "severity", "field", "n", "samples",
                                         "auto_fixable", "detail")

    @cached_property
    def violations(self) -> DataFrame:
        period_files = self.findings_full.filter(F.col("rule") == 20).select("file_id")
        return DQ.violations(self.checks, DQ.duplicate_groups(self.checks), period_files)

    @cached_property
    def tax_classes(self) -> DataFrame:
        from closewise.functions.taxid import classify
        t = self.conformed_rows.select("file_id", F.col("row_no").cast("int").alias("row_no"), "tax_id",
                                     classify(F.col("tax_id")).alias("c"))
        return t.select("file_id", "row_no", "tax_id", "c.cleaned", F.col("c.class").alias("class"),
                        "c.suggestion")

    @cached_property
    def file_scorecard(self) -> DataFrame:
        findings = self.findings_full       # before the counts, which read the table that the rules write
        return materialize(SC.file_scorecard(self.validated_files, self.receipt_counts, self.receipt_spec,
                                             findings, self.lookup_files, self.violations))

    @cached_property
    def batch_scorecard(self) -> DataFrame:
        return SC.batch_scorecard(self.receipt_files, self.file_scorecard)

    @cached_property
    def finding_digest(self) -> DataFrame:
        return SC.finding_digest(self.validated_files, self.findings_full)

    # ---- repair -------------------------------------------------------------------
    @cached_property
    def repair(self) -> DataFrame:
        return RP.repair(self.receipt_rows, self.s.placeholder_tax_id)

    @cached_property
    def revised_rows(self) -> DataFrame:
        """The repaired receipts with what the rules find in each, written once."""
        fixed = RP.repair(self.receipt_rows, self.s.placeholder_tax_id, RULE_COLUMNS)
        return Publisher(self.spark).write(self._checks(RP.revised_rows(fixed)), "revised_rows")

    @cached_property
    def normalized_receipts(self) -> DataFrame:
        fixed = RP.repair(self.conformed_rows, self.s.placeholder_tax_id, ("pos_company_code",))
        routed = S.route_companies(self.manifest_of("validate"), self.inputs.companies)
        return NR.normalize_receipts(RP.revised_rows(fixed), routed, self.company_codes, self.product_lookup,
                                     self.inputs.insurers)

    @cached_property
    def repaired_receipts(self) -> DataFrame:
        return RP.repaired_receipts(self.repair)

    @cached_property
    def changes(self) -> DataFrame:
        return RP.changes(self.repair)

    @cached_property
    def repair_summary(self) -> DataFrame:
        return materialize(RP.repair_summary(self.changes, self.receipt_counts))

    @cached_property
    def correction_summary(self) -> DataFrame:
        ok = self.receipt_files.filter(F.col("status") == "ok").select("file_id")
        return RP.correction_summary(ok, self.receipt_counts, self.changes)

    # ---- notices --------------------------------------------------------------------
    @cached_property
    def manual_findings(self) -> DataFrame:
        return N.select_manual(self.findings_full)

    @cached_property
    def brokers(self) -> DataFrame:
        return N.brokers(self.validated_files, self.inputs.inbox_files, self.manifest_of("validate"),
                         self.inputs.companies)

    @cached_property
    def notices(self) -> DataFrame:
        return materialize(N.render(self.brokers, self.manual_findings))

    # ---- snapshots and profiles -------------------------------------------------------
    @cached_property
    def snapshot_pairs(self) -> DataFrame:
        return SN.pair_snapshots(self.manifest_of("validate"), self.inputs.inbox_files)

    @cached_property
    def snapshot_issues(self) -> DataFrame:
        return SN.compare_snapshots(self.snapshot_pairs, SN.snapshot_totals(self.conformed_rows))

    @cached_property
    def snapshot_changes(self) -> DataFrame:
        return SN.receipt_changes(materialize(self.snapshot_pairs), self.conformed_rows)

    @cached_property
    def source_profile(self) -> DataFrame:
        return P.profile_sources(self.inputs.inbox_files, self.rows, self.manifest_of("reconcile"),
                                 self.inputs.companies)

    @cached_property
    def resends(self) -> DataFrame:
        m = self.manifest.filter(F.col("pipeline") == "reconcile")
        return P.compare_resends(self.inputs.inbox_files, m)

    @cached_property
    def ingest_manifest(self) -> DataFrame:
        return P.ingest_manifest(self.manifest_of("reconcile"), self.commissions,
                                 (*routing.SALES_LAYOUTS, routing.STATEMENT))

    # ---- audits ---------------------------------------------------------------------
    @cached_property
    def reconciliation_checks(self) -> DataFrame:
        it, s = self.items, self.s
        m = self.manifest_of("reconcile")
        parts = [A.failed_sources(m),
                 A.empty_sources(m, self.commissions, self.close_periods, s.empty_sources_limit),
                 A.has_items(it), A.no_ledger(it), A.ledger_only(it, self.ledger_companies),
                 A.similar_companies(it), A.pct_consistency(it), A.status_consistency(it, s),
                 A.outliers(it, s), A.control_total(it, self.recon_summary, s),
                 A.periods(it, self.close_periods), A.company_periods(it, self.close_periods)]
        return materialize(union_all(parts))

    @cached_property
    def validation_checks(self) -> DataFrame:
        s = self.s
        sc = self.file_scorecard
        volume = A.correction_volume(sc, self.repair_summary)
        repaired_counts = self.repaired_receipts.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
        needing = self.brokers.join(self.manual_findings.select("file_id").distinct(), "file_id")
        parts = [A.failed_validation(self.receipt_files), A.record_volume(sc, s),
                 A.finding_totals(self.batch_scorecard, sc), A.rule_coverage(self.findings_full, s),
                 A.rows_preserved(sc, repaired_counts, volume), volume,
                 A.notice_coverage(needing, self.notices), A.notice_content(self.notices)]
        return materialize(union_all(parts))

    @cached_property
    def all_checks(self) -> DataFrame:
        return self.reconciliation_checks.unionByName(self.validation_checks)

