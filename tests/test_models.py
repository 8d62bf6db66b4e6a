"""The model queries: held-out error below the mean's, held-out AUC, and whole coverage of customers."""

from __future__ import annotations

import os

import duckdb
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from solestat.operators import models
from solestat.plans import models as model_plans
from solestat.sources.schema import PURCHASE_COLUMNS
from solestat.sources.tables import read_accounts, read_purchases


def test_rating_model_beats_the_mean(spark, tables):
    for table_set in ("sf0.001", "odd"):
        folder = os.path.join(tables, table_set)
        row = model_plans.rating_model(spark, folder).first()
        rows = duckdb.connect().execute(f"SELECT count(*) FROM '{folder}/purchases.parquet'").fetchone()[0]
        assert row.rows == rows and row.train_rows + row.test_rows == rows
        assert abs(row.test_rows / rows - 0.2) <= 0.02
        assert row.rmse < row.baseline_rmse
        assert abs(row.r2 - (1 - (row.rmse / row.baseline_rmse) ** 2)) < 1e-12


def test_exact_repeats_fall_on_one_side(spark, tables):
    purchases = read_purchases(spark, os.path.join(tables, "odd"))
    sides = purchases.groupBy(*PURCHASE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(models.held_out(*PURCHASE_COLUMNS)).alias("sides")
    )
    assert sides.where("n > 1").count() > 0
    assert sides.where("sides > 1").count() == 0


def test_circle_lover_scores_cover_every_customer_and_rank_well(spark, tables):
    for table_set in ("sf0.01", "odd"):
        folder = os.path.join(tables, table_set)
        scores = model_plans.circle_lover_model(spark, folder)
        want = duckdb.connect().execute(f"SELECT count(DISTINCT customer_id) FROM '{folder}/purchases.parquet'").fetchone()[0]
        got = scores.agg(F.count(F.lit(1)), F.countDistinct("customer_id")).first()
        assert tuple(got) == (want, want)
        assert scores.where("in_test AND NOT labeled").count() == 0
        assert scores.where("p_circle_lover < 0 OR p_circle_lover > 1 OR predicted != (p_circle_lover >= 0.5)").count() == 0
        assert models.held_out_auc(scores, read_accounts(spark, folder)) >= 0.8


def test_taste_segments_cover_every_customer(spark, tables):
    folder = os.path.join(tables, "odd")
    segments = model_plans.customer_taste_clusters(spark, folder)
    want = duckdb.connect().execute(f"SELECT count(DISTINCT customer_id) FROM '{folder}/purchases.parquet'").fetchone()[0]
    got = segments.agg(F.count(F.lit(1)), F.countDistinct("customer_id"), F.min("segment"), F.max("segment")).first()
    assert got[0] == got[1] == want
    assert 0 <= got[2] <= got[3] < 4
    # the no-star circle niche concentrates in the segment whose word is 'circle'
    share = segments.groupBy("segment_word").agg(F.avg(F.col("circle_niche").cast("double")).alias("s"))
    best = share.orderBy(F.desc("s")).first()
    assert best.segment_word == "circle"


def test_taste_vectors_hold_only_the_words_that_a_customer_buys(spark, monkeypatch):
    rows = [(i, "name", None, f"word{i % 40} circle", 1.0, 1.0) for i in range(80)]
    schema = "customer_id bigint, customer_name string, purchase_date date, shoe_description string, shoe_price double, shoe_rating double"
    fit, seen = models.KMeans.fit, []

    def watched(model, data):
        seen.extend(row.features for row in data.select("features").collect())
        return fit(model, data)

    monkeypatch.setattr(models.KMeans, "fit", watched)
    assert models.taste_clusters(spark.createDataFrame(rows, schema)).count() == len(seen) == 80
    assert all(isinstance(vector, SparseVector) and vector.numNonzeros() <= 2 for vector in seen)
