"""closewise: month-end close for a group of insurance brokers, on Spark.

The library conforms broker receipt and sales workbooks (landed as cell rows)
to one schema, reconciles their commissions with ledger balances per company,
month and account class, validates receipts against a rule catalogue, repairs
what can be fixed automatically, drafts a notice to each broker and audits its
own results.  Every operator is a DataFrame-to-DataFrame function, so one plan
covers every uploaded file at once.
"""

from closewise.settings import Settings

__all__ = ["Settings"]
