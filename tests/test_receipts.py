"""The receipts table across a stop, and loads that run again."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from solestat.operators.exports_sql import TILL_EXPORT_MERGE
from solestat.operators.feed import utc_day
from solestat.plans.receipts import ReceiptsTable
from solestat.sources.tables import read_exports
from tests.oracle import canon_rows, diff, duck_rows


def test_stop_restart_and_a_load_run_again(spark, tables):
    folder, place = os.path.join(tables, "odd"), tempfile.mkdtemp(prefix="solestat-receipts-")
    exports = read_exports(spark, folder)
    first, last = exports.select(utc_day("exported_at").alias("night")).agg(F.min("night"), F.max("night")).first()
    half = first + (last - first) / 2
    early = exports.where(utc_day("exported_at") <= F.lit(half))
    ReceiptsTable(spark, place).merge_nightly(early, nights_per_step=300)

    # a load that stopped before its commit record leaves files that nothing reads
    exports.limit(3).write.parquet(f"{place}/receipts/step-000000099-stopped")
    restarted = ReceiptsTable(spark, place)
    merged = canon_rows(restarted.merge_nightly(exports, nights_per_step=300).collect())
    assert not diff(restarted.table().collect(), duck_rows(folder, TILL_EXPORT_MERGE))

    assert not restarted.merge_load(early, 1, half)
    steps = restarted.commits()[-1]["step"]
    assert restarted.merge_load(early, steps + 1, last)  # the same nights once more, as a new step
    assert canon_rows(restarted.table().collect()) == merged
