"""Alerts on worst-rated purchases: the same across stops, restarts and replays as over the whole feed at once."""

from __future__ import annotations

import os
import tempfile

import pytest

from solestat.plans.streams import streaming_worst_shoe_alerts
from solestat.sources.tables import read_purchases
from solestat.streaming.feed_streams_sql import STREAMING_WORST_SHOE_ALERTS
from solestat.streaming.rating_alerts import WorstShoeAlerts
from tests.oracle import diff, duck_rows
from tests.test_streaming import PIECES, _drop_last_commit, _land


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_alerts_over_the_whole_feed(spark, tables, table_set):
    folder = os.path.join(tables, table_set)
    want = duck_rows(folder, STREAMING_WORST_SHOE_ALERTS)
    problem = diff(streaming_worst_shoe_alerts(spark, folder).collect(), want)
    assert want and not problem, problem


def test_alerts_survive_restarts_and_replays(spark, tables):
    folder, root = os.path.join(tables, "odd"), tempfile.mkdtemp(prefix="solestat-alerts-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def job():
        return WorstShoeAlerts(spark, landing, os.path.join(root, "job"), read_purchases(spark, folder), files_per_trigger=1)

    _land(tables, "odd", landing, 0, 1)
    job().run_available()
    _land(tables, "odd", landing, 2, PIECES - 1)
    job().run_available()
    _drop_last_commit(os.path.join(root, "job"), "alerts")
    job().run_available()
    problem = diff(job().alerts().collect(), duck_rows(folder, STREAMING_WORST_SHOE_ALERTS))
    assert not problem, problem
