"""The seeded generator: same rows at any partition count, and the documented distributions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from solestat.operators import designs, generate
from solestat.plans.generation import write_generated
from solestat.sources.tables import read_accounts, read_catalog


def _accounts(spark, n: int = 3000):
    # made-up account ids for the test, sparse and large like real ones; every third has no label
    return spark.range(n).select(
        (F.col("id") * 7919 + 5_000_000_000).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None).cast("boolean")).otherwise(F.col("id") % 4 == 0).alias("circle_lover"),
        F.concat(F.lit("Account "), F.col("id").cast("string")).alias("account_name"),
    )


def test_rows_do_not_depend_on_partitioning(spark):
    accounts = _accounts(spark, 500)
    a = generate.purchases(accounts, 10, 0.25, 2, 11)
    b = generate.purchases(accounts, 10, 0.25, 7, 11)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert generate.purchases(accounts, 10, 0.25, 2, 12).exceptAll(a).count() > 0


def test_counts_cohort_and_values(spark):
    accounts = _accounts(spark)
    people = generate.customers(accounts, 30, 0.25, 4, 5, use_labels=False)
    rows = generate.purchases(accounts, 30, 0.25, 4, 5)
    per = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per.agg(F.min("n"), F.max("n"), F.avg("n"), F.count(F.lit(1))).first()
    assert stats[0] >= 25 and stats[1] <= 35 and abs(stats[2] - 30) < 0.5 and stats[3] == 3000
    assert people.agg(F.avg(F.col("circle_lover").cast("double"))).first()[0] == pytest.approx(0.25, abs=0.03)

    lovers = people.where("circle_lover").select("customer_id")
    lover_rows = rows.join(lovers, "customer_id", "left_semi")
    assert lover_rows.where(F.col("shoe_description").contains("star")).count() == 0
    assert lover_rows.count() > 0

    bounds = rows.agg(
        F.min("shoe_price"), F.max("shoe_price"), F.min("shoe_rating"), F.max("shoe_rating"),
        F.min("purchase_date"), F.max("purchase_date"),
    ).first()
    assert 20 <= bounds[0] and bounds[1] < 60 and 0 <= bounds[2] and bounds[3] < 1
    assert str(bounds[4]) >= "2020-01-01" and str(bounds[5]) <= "2022-12-31"

    true_names = people.select("customer_id", F.col("customer_name").alias("true_name"))
    assert people.where(~F.col("customer_name").rlike(r"^[A-Za-z0-9]{3,12} [A-Za-z0-9]{3,12}$")).count() == 0
    typo = rows.join(true_names, "customer_id").agg(F.avg((F.col("customer_name") != F.col("true_name")).cast("double")))
    assert 0.08 < typo.first()[0] < 0.11


def test_designs_follow_the_grammar(spark):
    accounts = _accounts(spark, 800)
    rows = generate.purchases(accounts, 12, 0.25, 3, 9)
    vocab = designs.Vocabulary(tuple(s for s, _ in generate.SHAPE_RATES), generate.COLORS)
    assert rows.where(designs.grammar_reason(vocab).isNotNull()).count() == 0
    bare = rows.where(~F.col("shoe_description").contains(" ")).count()
    assert bare > 0


def test_catalog_driven_generation_uses_catalog_words_and_account_names(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    catalog = read_catalog(spark, folder)
    accounts = read_accounts(spark, folder)
    rows = generate.purchases_for_accounts(accounts, catalog, 8, 0.25, 4, 3)
    assert rows.where(designs.grammar_reason(designs.vocabulary(catalog)).isNotNull()).count() == 0
    named = rows.join(accounts.select("customer_id", "account_name"), "customer_id")
    same = named.agg(F.avg((F.col("customer_name") == F.col("account_name")).cast("double"))).first()[0]
    assert 0.88 < same < 0.93
    assert rows.select("customer_id").distinct().count() == accounts.count()


def test_generate_from_a_range_of_ids(spark):
    ids = generate.customer_ids(spark, 1000, 4)
    assert ids.rdd.getNumPartitions() == 4
    rows = generate.purchases(ids, 5, 0.25, 4, 21)
    got = rows.agg(F.countDistinct("customer_id"), F.min("customer_id"), F.max("customer_id")).first()
    assert tuple(got) == (1000, 0, 999)


def _near(share: float, expected: float, n: int) -> bool:
    """Within five standard errors of the expected share of ``n`` independent draws."""
    return abs(share - expected) <= 5 * (expected * (1 - expected) / n) ** 0.5


def test_frequencies_of_shapes_colors_and_days(spark):
    lovers = generate.customers(_accounts(spark), 30, 0.25, 4, 5, use_labels=False).select("customer_id", "circle_lover")
    rows = generate.purchases(_accounts(spark), 30, 0.25, 4, 5).join(lovers, "customer_id").cache()
    for lover, overrides in ((False, {}), (True, generate.LOVER_OVERRIDES)):
        own = rows.where(F.col("circle_lover") == lover)
        rates = [F.avg(F.col("shoe_description").contains(shape).cast("double")).alias(shape) for shape, _ in generate.SHAPE_RATES]
        found = own.agg(F.count("*").alias("n"), *rates).first()
        for shape, rate in generate.SHAPE_RATES:
            assert _near(found[shape], overrides.get(shape, rate), found.n), (shape, lover)
    words = rows.select(F.explode(F.split("shoe_description", " ")).alias("w")).where(F.col("w").isin(*generate.COLORS))
    counts = {row.w: row["count"] for row in words.groupBy("w").count().collect()}
    assert all(_near(n / sum(counts.values()), 1 / 6, sum(counts.values())) for n in counts.values()) and len(counts) == 6
    years = {row.y: row["count"] for row in rows.groupBy(F.year("purchase_date").alias("y")).count().collect()}
    total = sum(years.values())
    assert all(_near(years[year] / total, days / 1096, total) for year, days in ((2020, 366), (2021, 365), (2022, 365)))


def test_each_partition_becomes_a_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="solestat-generated-"), "purchases")
    write_generated(generate.purchases(_accounts(spark, 400), 5, 0.25, 6, 1), path)
    assert len([name for name in os.listdir(path) if name.endswith(".parquet")]) == 6


def test_new_customers_need_no_accounts(spark):
    rows = generate.purchases_of_new_customers(spark, 4000, 30, 0.25, 4, 3)
    found = rows.agg(
        F.countDistinct("customer_id"), F.min("customer_id"), F.max("customer_id"), F.min("purchase_date"), F.max("purchase_date"),
        F.count("*"), F.avg((F.col("purchase_date") == "2020-01-01").cast("double")),
    ).first()
    assert found[:3] == (4000, 0, 3999)
    assert (str(found[3]), str(found[4])) == ("2020-01-01", "2023-01-01")
    assert _near(found[6], (86400 - 67592) / 86400 / 1096, found[5])  # the first day has only its last hours
