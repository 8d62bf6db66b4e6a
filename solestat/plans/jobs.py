"""The Parquet-to-Parquet summary job.

Usage: ``python -m solestat.plans.jobs RULES INPUT OUTPUT`` with RULES ``v2``
(documented rules), ``v1`` (older rules) or a name that the caller has given to
rules of its own with :func:`register_rules`. The input columns bind by name; a
missing or narrowing column fails, naming it, before anything is written, and so
does a row with a NULL column or a NaN price or rating. The output folder must
not exist: the job never replaces or removes an existing folder.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import summary
from solestat.session import fresh_dir
from solestat.sources.schema import PURCHASE_SCHEMA, conform, require_valid
from solestat.sources.tables import table_path


#: What the job can run by name: purchases to the ten columns of the summary.
RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    name: partial(summary.customer_summary, rules=name) for name in summary.RULE_SETS
}


def register_rules(name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Let the job run ``transform`` (purchases to the ten summary columns) under ``name``."""
    if name in summary.RULE_SETS:
        raise ValueError(f"{name!r} is a rule set of the library; choose another name")
    RULES[name] = transform


def run_summary_job(spark: SparkSession, args: Sequence[str], *, on_invalid: str = "error") -> str:
    """Summarize the purchases at ``args[1]`` under the rules named ``args[0]`` into the new folder ``args[2]``.

    ``on_invalid``: rows with a NULL column or a NaN price or rating fail the job (``error``),
    are left out (``drop``) or take part (``keep``).
    """
    if len(args) != 3:
        raise ValueError(f"expected three arguments (rules, input, output), got {len(args)}")
    rules, source, target = args
    if rules not in RULES:
        raise ValueError(f"unknown rule set {rules!r}; expected one of {sorted(RULES)}")
    purchases = require_valid(conform(spark.read.parquet(source), PURCHASE_SCHEMA), on_invalid)
    RULES[rules](purchases).select(*summary.SUMMARY_COLUMNS).write.mode("errorifexists").parquet(target)
    return target


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The job run under the documented rules over the folder's purchases; the written table read back."""
    target = fresh_dir(spark, "summary_job")
    run_summary_job(spark, ["v2", table_path(folder, "purchases"), target])
    return spark.read.parquet(target)


def custom_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The job run under rules of the user's own, here telling star and circle designs by whole words."""
    register_rules("whole_word", summary.whole_word_summary)
    target = fresh_dir(spark, "custom_summary_job")
    run_summary_job(spark, ["whole_word", table_path(folder, "purchases"), target])
    return spark.read.parquet(target)


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The summary job's output, saved as Parquet, read back and reduced to its headline figures."""
    return summary.summary_metrics(summary_job(spark, folder))


def main(argv: Sequence[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("solestat-summary").getOrCreate()
    run_summary_job(spark, args)


if __name__ == "__main__":
    main()
