"""Results do not depend on how the input is partitioned."""

import os

from closewise.plans.batch import Batch
from closewise.sources.tables import Inputs


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_results_independent_of_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    base = Inputs.load(spark, folder)
    spread = base.replace(sheet_rows=base.sheet_rows.repartition(13, "row_no"),
                          inbox_files=base.inbox_files.repartition(5))
    a, b = Batch(base), Batch(spread)
    assert _rows(a.findings) == _rows(b.findings)
    assert _rows(a.items) == _rows(b.items)
    assert _rows(a.changes) == _rows(b.changes)
