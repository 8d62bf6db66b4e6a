"""Structured Streaming jobs over the arriving purchase feed.

Each job reads the feed folder (or file) as a stream of Parquet files in
arrival order and keeps its progress in checkpoint folders below one job
folder on shared storage, so a stopped or failed job resumes where it
left off when it is started again with the same folder.

* :class:`FeedIngest` appends accepted rows to a purchases-layout table
  and rejected rows, with their reason, to a quarantine table. Both are
  file sinks, whose commit log makes every micro-batch land exactly once.
* :class:`FeedBatchReport` counts the rows of each arrival batch.
* :class:`HourlyFeedCounts` counts rows and customers per arrival hour,
  publishes an hour once it is complete, and again if a late row comes.
* :class:`FeedDedup` passes each distinct purchase on once, the earliest
  arrival: every micro-batch keeps its earliest row per purchase and
  anti-joins the purchases already passed on in the same months.
* :class:`StreamingFeedSummary` keeps mergeable partial rows per customer
  and spelling; the customer summary is finished from them.

The last four reduce each micro-batch to rows that merge later by a plain
aggregation. They hold no state in memory and need no watermark, so no row
is too late for them. What they write for a micro-batch goes to the partition
``_mb=<batch id>`` with dynamic partition overwrite, so a micro-batch replayed
after a failure replaces its own earlier attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solestat.operators import feed as feed_ops
from solestat.operators import partials
from solestat.operators.summary import design_rows
from solestat.session import path_exists
from solestat.sources.schema import FEED_SCHEMA, PURCHASE_COLUMNS, invalid_purchase

BATCH_PARTITION = "_mb"


def feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``source`` (a Parquet file or folder of files) as a stream in arrival order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _folder_and_filter(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _folder_and_filter(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream watches a folder: a single file is watched as its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return str(path.getParent()), path.getName()
    return source, None


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def _write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch to ``path/_mb=<batch_id>``, replacing an earlier attempt of it.

    A micro-batch without rows leaves no file, so the table begins with an empty file that tells its columns.
    """
    layout = "/".join([path, f"{BATCH_PARTITION}=-1", *[f"{name}=0" for name in partitions]])
    if not path_exists(df.sparkSession, f"{layout}/_SUCCESS"):
        df.sparkSession.createDataFrame([], df.drop(*partitions).schema).write.mode("overwrite").parquet(layout)
    (
        df.withColumn(BATCH_PARTITION, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_PARTITION, *partitions)
        .parquet(path)
    )


class _FeedJob:
    """Common parts: the job folder, its checkpoints and running to the end of the input."""

    def __init__(self, spark: SparkSession, source: str, job_dir: str, files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.job_dir = job_dir.rstrip("/")
        self.files_per_trigger = files_per_trigger

    def _checkpoint(self, name: str) -> str:
        return f"{self.job_dir}/_checkpoints/{name}"

    def _stream(self) -> DataFrame:
        return feed_stream(self.spark, self.source, self.files_per_trigger)

    def start(self, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
        raise NotImplementedError

    def run_available(self) -> None:
        """Process everything that has arrived, then stop; safe to call again later."""
        for query in self.start(available_now=True):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()


class FeedIngest(_FeedJob):
    """Accepted feed rows to ``job_dir/purchases``, rejected ones to ``job_dir/quarantine``."""

    @property
    def purchases_path(self) -> str:
        return f"{self.job_dir}/purchases"

    @property
    def quarantine_path(self) -> str:
        return f"{self.job_dir}/quarantine"

    def start(self, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
        stream = self._stream()
        accepted = stream.where(~invalid_purchase()).select(*PURCHASE_COLUMNS)
        rejected = feed_ops.quarantine(stream)
        queries = []
        for name, df, path in (
            ("purchases", accepted, self.purchases_path),
            ("quarantine", rejected, self.quarantine_path),
        ):
            writer = (
                df.writeStream.format("parquet")
                .option("path", path)
                .option("checkpointLocation", self._checkpoint(name))
                .outputMode("append")
            )
            queries.append(_trigger(writer, available_now, interval).start())
        return queries

    def purchases(self) -> DataFrame:
        """The ingested purchases; the file sink's commit log hides files of unfinished batches."""
        return self.spark.read.parquet(self.purchases_path)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)


class _ReducedFeedJob(_FeedJob):
    """A job that reduces each micro-batch in ``_apply`` and merges what was written when it is read."""

    name = "reduced"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, available_now: bool = True, interval: str | None = None) -> list[StreamingQuery]:
        writer = (
            self._stream()
            .writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self._checkpoint(self.name))
        )
        return [_trigger(writer, available_now, interval).start()]


class FeedBatchReport(_ReducedFeedJob):
    """Per arrival batch: rows, rejected rows, late accepted rows and the arrival span."""

    name = "report"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(feed_ops.batch_report(batch), f"{self.job_dir}/counts", batch_id)

    def report(self) -> DataFrame:
        """The report on all rows that have arrived; an arrival batch can come in several micro-batches."""
        counts = [F.sum(c).alias(c) for c in ("rows", "rejected", "late_rows")]
        span = [F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival")]
        return self.spark.read.parquet(f"{self.job_dir}/counts").groupBy("batch_id").agg(*counts, *span)


class HourlyFeedCounts(_ReducedFeedJob):
    """Per whole UTC arrival hour: rows, accepted rows, distinct customers and late accepted rows.

    Each micro-batch adds its counts per hour and customer. An hour is complete,
    and published, when a row of a later hour has arrived; if another row of it
    comes after that, it is published anew.
    """

    name = "hourly"

    @property
    def counts_path(self) -> str:
        return f"{self.job_dir}/customer_hours"

    @property
    def published_path(self) -> str:
        return f"{self.job_dir}/hourly"

    @staticmethod
    def _per_hour(per_customer: DataFrame) -> DataFrame:
        merged = per_customer.groupBy("window_start", "customer_id").agg(
            *[F.sum(c).alias(c) for c in ("rows", "accepted", "late")]
        )
        return merged.groupBy("window_start").agg(
            F.sum("rows").alias("rows"),
            F.sum("accepted").alias("accepted"),
            F.count("customer_id").alias("customers"),
            F.sum("late").alias("late"),
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        bad = invalid_purchase()
        per_customer = batch.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "customer_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(~bad, 1)).alias("accepted"),
            F.count(F.when(~bad & feed_ops.is_late(), 1)).alias("late"),
        )
        _write_batch(per_customer, self.counts_path, batch_id)
        counts = self.spark.read.parquet(self.counts_path).where(F.col(BATCH_PARTITION) <= batch_id)
        new = F.col(BATCH_PARTITION) == batch_id
        newest, was_newest = counts.agg(F.max("window_start"), F.max(F.when(~new, F.col("window_start")))).first()
        # the hours of this micro-batch, and the one that was the newest until now
        changed = counts.where(new | (F.col("window_start") == F.lit(was_newest))).select("window_start").distinct()
        complete = counts.where(F.col("window_start") < F.lit(newest)).join(changed, "window_start", "left_semi")
        _write_batch(self._per_hour(complete), self.published_path, batch_id)

    def published(self) -> DataFrame:
        """The complete hours, each as it was published last."""
        last = Window.partitionBy("window_start").orderBy(F.desc(BATCH_PARTITION))
        versions = self.spark.read.parquet(self.published_path).withColumn("_turn", F.row_number().over(last))
        return versions.where("_turn = 1").drop("_turn", BATCH_PARTITION)

    def counts(self) -> DataFrame:
        """Every hour with a row so far: the complete ones as published, and the newest one as it stands."""
        counts = self.spark.read.parquet(self.counts_path)
        newest = counts.agg(F.max("window_start")).first()[0]
        hours = self._per_hour(counts.where(F.col("window_start") == F.lit(newest)))
        hours = self.published().unionByName(hours)
        end = F.col("window_start") + F.expr("interval 1 hour")
        return hours.select("window_start", end.alias("window_end"), "rows", "accepted", "customers", "late")


class FeedDedup(_ReducedFeedJob):
    """Each distinct purchase once, with all eight columns of its earliest arrival."""

    name = "dedup"

    @property
    def output_path(self) -> str:
        return f"{self.job_dir}/first_arrivals"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.year("purchase_date") * 100 + F.month("purchase_date"), F.lit(0)).alias("_month")
        firsts = batch.groupBy(*PURCHASE_COLUMNS).agg(F.min(F.struct("arrived_at", "batch_id")).alias("_first"))
        firsts = firsts.select("_first.batch_id", "_first.arrived_at", *PURCHASE_COLUMNS, month)
        if path_exists(self.spark, self.output_path):
            # equal purchases have equal dates: only the months of this micro-batch are read again
            months = [row[0] for row in batch.select(month).distinct().collect()]
            seen = self.spark.read.parquet(self.output_path).where(
                (F.col(BATCH_PARTITION) < batch_id) & F.col("_month").isin(months)
            )
            seen = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in PURCHASE_COLUMNS])
            same = [firsts[c].eqNullSafe(seen[f"_seen_{c}"]) for c in PURCHASE_COLUMNS]
            firsts = firsts.join(seen, same, "left_anti")
        _write_batch(firsts, self.output_path, batch_id, "_month")

    def first_arrivals(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop(BATCH_PARTITION, "_month")


class StreamingFeedSummary(_ReducedFeedJob):
    """The customer summary of the accepted feed, kept up to date as rows stream in."""

    name = "partials"

    @property
    def quarantine_path(self) -> str:
        return f"{self.job_dir}/quarantine"

    @property
    def compactions_path(self) -> str:
        return f"{self.job_dir}/compactions"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        accepted = feed_ops.accepted(batch)
        _write_batch(partials.partial(accepted), f"{self.job_dir}/partials", batch_id)
        _write_batch(design_rows(accepted, ("customer_id",)).distinct(), f"{self.job_dir}/designs", batch_id)
        _write_batch(feed_ops.quarantine(batch), self.quarantine_path, batch_id)

    def _rows(self) -> tuple[int, DataFrame, DataFrame]:
        """The last micro-batch, and the partial and design rows: those compacted, and those written since."""
        upto, folder, kinds = -1, None, ("partials", "designs")
        if path_exists(self.spark, self.compactions_path):
            records = self.spark.read.option("recursiveFileLookup", "true").parquet(self.compactions_path)
            upto, folder = records.orderBy(F.desc("upto")).first()
        found = [self.spark.read.parquet(f"{self.job_dir}/{kind}").where(F.col(BATCH_PARTITION) > upto) for kind in kinds]
        last = found[0].agg(F.max(BATCH_PARTITION)).first()[0]
        found = [rows.drop(BATCH_PARTITION) for rows in found]
        if folder:
            found = [self.spark.read.parquet(f"{folder}/{kind}").unionByName(rows) for kind, rows in zip(kinds, found)]
        return upto if last is None else last, *found

    def compact(self) -> int:
        """Merge what the micro-batches wrote into one copy; returns the last micro-batch in it.

        Readers then read that copy and later micro-batches only, so reading
        costs the number of customers, not of updates. The copy gets a fresh
        folder and becomes visible through a record written after it; nothing
        earlier is removed. Call it between runs of the job, for example daily.
        """
        upto, parts, designs = self._rows()
        folder = f"{self.job_dir}/compacted/upto-{upto:012d}-{uuid.uuid4().hex[:8]}"
        partials.merge(parts).write.parquet(f"{folder}/partials")
        designs.distinct().write.parquet(f"{folder}/designs")
        record = self.spark.createDataFrame([(upto, folder)], "upto bigint, folder string").coalesce(1)
        record.write.parquet(f"{self.compactions_path}/upto-{upto:012d}-{uuid.uuid4().hex[:8]}")
        return upto

    def summary(self) -> DataFrame:
        _, parts, designs = self._rows()
        return partials.finish(partials.merge(parts), designs)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop(BATCH_PARTITION)
