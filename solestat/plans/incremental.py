"""Customer summary kept up to date as feed batches arrive, without rereading history.

State lives in a folder on shared storage. Step 0 holds the history; each later
step applies a contiguous range of feed batches, in batch order, and adds

* the rejected feed rows, with reasons;
* the partial rows of the accepted ones, per customer and spelling;
* their design rows.

Nothing that is there already is read or rewritten for that: partial rows merge
with an aggregation and design rows with a union, whenever they are read. Then
``refresh`` recomputes the summary rows of the customers that the new steps
touched and adds them to the summary table; a customer's current row is the one
of the newest refresh. Every ``compact_every`` steps the partial and design rows
are merged into one folder each.

A commit record that names the live folders is written last. Every folder has a
fresh name and is only visible once a record names it, so a step cut short by a
lost executor or driver is redone on restart, from the first batch not yet
committed; nothing written by an earlier attempt is read or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.operators import feed as feed_ops
from solestat.operators import partials
from solestat.operators.summary import design_rows
from solestat.session import path_exists, stored
from solestat.sources.schema import PURCHASE_SCHEMA

RECORD = (
    "version bigint, step bigint, last_batch bigint, partials array<string>, designs array<string>, "
    "summary array<string>, waiting array<string>, quarantine array<string>"
)


class IncrementalSummary:
    """A summary table and its partial state under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, compact_every: int = 24):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.compact_every = compact_every

    # -- commit records -------------------------------------------------
    def last_commit(self) -> dict | None:
        """The newest commit record, or None before the first step."""
        path = f"{self.state_dir}/commits"
        if not path_exists(self.spark, path):
            return None
        commits = self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(path)
        newest = commits.orderBy(F.desc("version")).limit(1).collect()
        return newest[0].asDict() if newest else None

    def _commit(self, was: dict | None, **changes) -> dict:
        empty = {"step": 0, "last_batch": None, "partials": [], "designs": [], "summary": [], "waiting": [], "quarantine": []}
        record = (was or empty) | changes | {"version": was["version"] + 1 if was else 0}
        row = self.spark.createDataFrame([record], RECORD).coalesce(1)
        row.write.parquet(f"{self.state_dir}/commits/{record['version']:09d}-{uuid.uuid4().hex[:8]}")
        return record

    def _write(self, rows: DataFrame, kind: str, step: int) -> str:
        path = f"{self.state_dir}/{kind}/step-{step:09d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        return path

    def _require(self) -> dict:
        commit = self.last_commit()
        if commit is None:
            raise RuntimeError(f"no committed step under {self.state_dir}; call start() first")
        return commit

    # -- reading --------------------------------------------------------
    def summary(self) -> DataFrame:
        """The summary table as of the last refresh."""
        return self._newest(self.spark.read.parquet(*self._require()["summary"]))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """Each customer's row of the newest refresh; there is at most one per refresh."""
        newest = F.max("_refresh").over(Window.partitionBy("customer_id"))
        return rows.withColumn("_newest", newest).where("_refresh = _newest").drop("_refresh", "_newest")

    def quarantine(self) -> DataFrame:
        """All rejected feed rows so far, with reasons."""
        return self.spark.read.parquet(*self._require()["quarantine"])

    # -- writing --------------------------------------------------------
    def _added(self, purchases: DataFrame, step: int) -> tuple[str, str]:
        designs = design_rows(purchases, ("customer_id",)).distinct()
        return self._write(partials.partial(purchases), "partials", step), self._write(designs, "designs", step)

    def start(self, history: DataFrame | None = None) -> dict:
        """Create step 0 from the history (or an empty one); a no-op when a step exists."""
        commit = self.last_commit()
        if commit is not None:
            return commit
        if history is None:
            history = self.spark.createDataFrame([], PURCHASE_SCHEMA)
        parts, designs = self._added(history, 0)
        first = partials.finish(self.spark.read.parquet(parts), self.spark.read.parquet(designs))
        summary = self._write(first.withColumn("_refresh", F.lit(0).cast("bigint")), "summary", 0)
        return self._commit(None, partials=[parts], designs=[designs], summary=[summary])

    def apply_rows(self, rows: DataFrame, step: int, last_batch: int, commit: dict | None = None) -> dict | None:
        """Apply feed rows as step ``step``; None when that step is already committed."""
        commit = commit or self._require()
        if step <= commit["step"]:
            return None
        rejected = self._write(feed_ops.quarantine(rows), "quarantine", step)
        parts, designs = self._added(feed_ops.accepted(rows), step)
        live = {"partials": [*commit["partials"], parts], "designs": [*commit["designs"], designs]}
        waiting = [*commit["waiting"], parts]
        if len(live["partials"]) > self.compact_every:
            merged = partials.merge(self.spark.read.parquet(*live["partials"]))
            distinct = self.spark.read.parquet(*live["designs"]).distinct()
            live = {"partials": [self._write(merged, "partials", step)], "designs": [self._write(distinct, "designs", step)]}
        quarantine = [*commit["quarantine"], rejected]
        return self._commit(commit, step=step, last_batch=last_batch, waiting=waiting, quarantine=quarantine, **live)

    def refresh(self, commit: dict | None = None) -> dict:
        """Bring the summary rows of the customers touched since the last refresh up to date."""
        commit = commit or self._require()
        if not commit["waiting"]:
            return commit
        touched = self.spark.read.parquet(*commit["waiting"]).select("customer_id").distinct()
        parts, designs = (
            self.spark.read.parquet(*commit[kind]).join(touched, "customer_id", "left_semi") for kind in ("partials", "designs")
        )
        merged = stored(partials.merge(parts), "touched-partials")  # so that no task holds the rows for all steps at once
        changed = partials.finish(merged, designs).withColumn("_refresh", F.lit(commit["version"] + 1))
        summary = [*commit["summary"], self._write(changed, "summary", commit["step"])]
        if len(summary) > self.compact_every:
            current = self._newest(self.spark.read.parquet(*summary)).withColumn("_refresh", F.lit(commit["version"] + 1))
            summary = [self._write(current, "summary", commit["step"])]
        return self._commit(commit, summary=summary, waiting=[])

    def apply_feed(self, feed: DataFrame, batches_per_step: int = 24) -> dict:
        """Apply every feed batch after the last committed one, ``batches_per_step`` batches per step, then refresh.

        Only the bounds of the batch ids are brought to the driver, never rows.
        """
        commit = self._require()
        done = commit["last_batch"]
        pending = feed if done is None else feed.where(F.col("batch_id") > done)
        first, last = pending.agg(F.min("batch_id"), F.max("batch_id")).first()
        while first is not None and first <= last:
            upto = min(first + batches_per_step - 1, last)
            rows = feed.where(F.col("batch_id").between(first, upto))
            commit = self.apply_rows(rows, commit["step"] + 1, upto, commit)
            first = upto + 1
        return self.refresh(commit)
