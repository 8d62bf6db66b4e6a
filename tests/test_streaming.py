"""The feed streaming jobs: final results equal the batch statements, across stops and restarts.

The feed is cut by arrival batch into several Parquet files that land in
a folder in arrival order. Each job first sees part of the files, stops,
and is started again with the same job folder after the rest has landed;
the lost-commit case replays the last micro-batch, as after a failure
between writing a micro-batch and recording it.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from solestat.operators.feed_sql import FEED_BATCH_REPORT
from solestat.sources.schema import FEED_SCHEMA
from solestat.streaming import feed_streams_sql as sql
from solestat.streaming.feed_streams import FeedBatchReport, FeedDedup, FeedIngest, HourlyFeedCounts, StreamingFeedSummary
from tests.oracle import diff, duck_rows

PIECES = 4


def _land(tables: str, table_set: str, landing: str, first: int, last: int) -> None:
    """Write pieces ``first``..``last`` of the feed (cut by batch_id) into ``landing``, oldest first."""
    feed = pq.read_table(os.path.join(tables, table_set, "purchase_feed.parquet"))
    ids = feed.column("batch_id").to_pylist()
    hi = max(ids) + 1
    for piece in range(first, last + 1):
        lo_b, hi_b = hi * piece // PIECES, hi * (piece + 1) // PIECES
        rows = [i for i, b in enumerate(ids) if lo_b <= b < hi_b]
        path = os.path.join(landing, f"feed-{piece:03d}.parquet")
        pq.write_table(feed.take(rows), path)
        os.utime(path, (1_700_000_000 + piece, 1_700_000_000 + piece))


def _drop_last_commit(job_dir: str, name: str) -> None:
    commits = os.path.join(job_dir, "_checkpoints", name, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


JOBS = {
    "ingest": (FeedIngest, lambda job: job.purchases(), sql.STREAMING_FEED_INGEST, "purchases"),
    "hourly": (HourlyFeedCounts, lambda job: job.counts(), sql.STREAMING_HOURLY_FEED_COUNTS, "hourly"),
    "report": (FeedBatchReport, lambda job: job.report(), FEED_BATCH_REPORT, "report"),
    "dedup": (FeedDedup, lambda job: job.first_arrivals(), sql.STREAMING_FEED_DEDUP, "dedup"),
    "summary": (StreamingFeedSummary, lambda job: job.summary(), sql.STREAMING_FEED_SUMMARY, "partials"),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_restart_gives_batch_result(spark, tables, name, table_set):
    make, result, statement, replay = JOBS[name]
    root = tempfile.mkdtemp(prefix="solestat-stream-")
    landing, job_dir = os.path.join(root, "landing"), os.path.join(root, "job")
    os.makedirs(landing)

    _land(tables, table_set, landing, 0, 1)
    make(spark, landing, job_dir, files_per_trigger=1).run_available()

    first = make(spark, landing, job_dir, files_per_trigger=1)
    if hasattr(first, "compact"):
        first.compact()

    _land(tables, table_set, landing, 2, PIECES - 1)
    make(spark, landing, job_dir, files_per_trigger=1).run_available()
    if replay:
        _drop_last_commit(job_dir, replay)
        make(spark, landing, job_dir, files_per_trigger=1).run_available()

    got = result(make(spark, landing, job_dir)).collect()
    want = duck_rows(os.path.join(tables, table_set), statement)
    problem = diff(got, want)
    assert not problem, f"{name} on {table_set}:\n{problem}"


def test_quarantine_holds_every_rejected_row(spark, tables):
    folder = os.path.join(tables, "odd")
    job = FeedIngest(spark, os.path.join(folder, "purchase_feed.parquet"), tempfile.mkdtemp(prefix="solestat-ingest-"))
    job.run_available()
    from solestat.operators.feed_sql import FEED_QUARANTINE

    problem = diff(job.quarantine().collect(), duck_rows(folder, FEED_QUARANTINE))
    assert not problem, problem


def test_a_row_of_an_earlier_hour_is_counted_and_its_hour_published_again(spark):
    root = tempfile.mkdtemp(prefix="solestat-late-hour-")
    landing, job_dir = os.path.join(root, "landing"), os.path.join(root, "job")
    os.makedirs(landing)

    def land(name: str, *hours: int) -> None:
        # made-up purchases for the test, each at half past an hour of one day
        rows = [
            (1, datetime.datetime(2023, 1, 1, hour, 30), 7, "Ann Lee", datetime.date(2023, 1, 1), "red star", 20.0, 5.0)
            for hour in hours
        ]
        columns = {field: list(values) for field, values in zip(FEED_SCHEMA.fieldNames(), zip(*rows))}
        columns["arrived_at"] = pa.array(columns["arrived_at"], pa.timestamp("us", "UTC"))
        pq.write_table(pa.table(columns), os.path.join(landing, f"{name}.parquet"))

    def hours(counts) -> dict[int, int]:
        return {row.hour: row.rows for row in counts.selectExpr("hour(window_start) as hour", "rows").collect()}

    land("a", 8, 9, 12)
    job = HourlyFeedCounts(spark, landing, job_dir, files_per_trigger=1)
    job.run_available()
    assert hours(job.published()) == {8: 1, 9: 1} and hours(job.counts()) == {8: 1, 9: 1, 12: 1}
    land("b", 8)
    job.run_available()
    assert hours(job.published()) == {8: 2, 9: 1} and hours(job.counts()) == {8: 2, 9: 1, 12: 1}


def test_small_feeds_have_results(spark):
    """One hour of plain designs without a rejected row: no complete hour, no star or circle, an empty quarantine."""
    root = tempfile.mkdtemp(prefix="solestat-stream-")
    at = datetime.datetime(2023, 1, 1, 8, 30, tzinfo=datetime.timezone.utc)
    rows = [(1, at, 5, "Ada", at.date(), "plain red", 20.0, 5.0)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(os.path.join(root, "landing"))
    jobs = {make: make(spark, os.path.join(root, "landing"), os.path.join(root, make.__name__)) for make, *_ in JOBS.values()}
    for job in jobs.values():
        job.run_available()
    assert [(row.rows, row.accepted) for row in jobs[HourlyFeedCounts].counts().collect()] == [(1, 1)]
    assert jobs[HourlyFeedCounts].published().count() == 0
    (summary,) = jobs[StreamingFeedSummary].summary().collect()
    assert (summary.customer_id, summary.total_purchases, summary.circle_lover_designs) == (5, 1, None)
    assert jobs[StreamingFeedSummary].quarantine().count() == jobs[FeedIngest].quarantine().count() == 0
    assert jobs[FeedDedup].first_arrivals().count() == jobs[FeedBatchReport].report().count() == 1
