"""Learned views of the purchases: a rating model, the circle-lover scorer and taste segments.

All three use Spark MLlib estimators on features built with built-in
expressions, so training and scoring are distributed: linear and
logistic regression fit from one aggregation pass per iteration (normal
equations or L-BFGS over partition-wise gradients), and k-means runs
its assignment step on the executors. Held-out sides are chosen by a
hash of row content or of the customer id, so they are the same on every
run and every cluster size, and exact repeats of a row fall on one side.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.functions.columns import is_circle, is_star, words
from solestat.operators.designs import vocabulary
from solestat.session import stored
from solestat.sources.schema import PURCHASE_COLUMNS

# Share of rows (or customers) held out for testing, in percent.
TEST_PERCENT = 20


def held_out(*columns: str, percent: int = TEST_PERCENT) -> Column:
    """True for about ``percent``% of rows, chosen by a hash of ``columns``; equal values share a side."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(100)) < F.lit(percent)


def _token_flags(tokens, description: str = "shoe_description") -> list[Column]:
    """One 0/1 column per token: some word of the description equals it, ignoring case."""
    return [F.array_contains(words(description), F.lit(t.lower())).cast("double").alias(f"_t{i}") for i, t in enumerate(tokens)]


def rating_model(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fit a linear model of the rating on catalog-token flags and price; report held-out error.

    One row: rows, train_rows, test_rows, rmse and baseline_rmse (the
    training mean as the prediction) on the test rows, and r2.
    """
    tokens = vocabulary(catalog).tokens
    flags = _token_flags(tokens)
    data = purchases.select(
        *flags,
        F.col("shoe_price").cast("double").alias("_price"),
        F.col("shoe_rating").cast("double").alias("label"),
        held_out(*PURCHASE_COLUMNS).alias("_test"),
    )
    features = VectorAssembler(inputCols=[f"_t{i}" for i in range(len(tokens))] + ["_price"], outputCol="features")
    assembled = features.transform(data)
    train = assembled.where(~F.col("_test"))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-6, solver="normal").fit(train)
    # the training mean is one number; it comes back to the driver as a constant of the test plan
    train_mean = train.agg(F.avg("label")).first()[0]
    test = F.col("_test")
    summary = model.transform(assembled).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~test, 1)).alias("train_rows"),
        F.count(F.when(test, 1)).alias("test_rows"),
        F.avg(F.when(test, F.pow(F.col("prediction") - F.col("label"), 2))).alias("_mse"),
        F.avg(F.when(test, F.pow(F.lit(train_mean) - F.col("label"), 2))).alias("_base_mse"),
    )
    rmse, base = F.sqrt("_mse"), F.sqrt("_base_mse")
    return summary.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        rmse.alias("rmse"),
        base.alias("baseline_rmse"),
        (F.lit(1.0) - F.pow(rmse / base, 2)).alias("r2"),
    )


def customer_design_features(purchases: DataFrame) -> DataFrame:
    """Per customer, from their own purchases only: row count, star and circle shares, niche flag, means."""
    star, circle = is_star(), is_circle()
    per = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(star, 1)).alias("_star"),
        F.count(F.when(circle, 1)).alias("_circle"),
        F.avg("shoe_price").alias("_price"),
        F.avg("shoe_rating").alias("_rating"),
    )
    return per.select(
        "customer_id",
        F.log1p("_rows").alias("f_rows"),
        (F.col("_star") / F.col("_rows")).alias("f_star_share"),
        (F.col("_circle") / F.col("_rows")).alias("f_circle_share"),
        (F.col("_star") == 0).cast("double").alias("f_no_star"),
        ((F.col("_star") == 0) & (F.col("_circle") > 0)).cast("double").alias("f_niche"),
        F.col("_price").alias("f_price"),
        F.col("_rating").alias("f_rating"),
    )


FEATURES = ("f_rows", "f_star_share", "f_circle_share", "f_no_star", "f_niche", "f_price", "f_rating")


def circle_lover_scores(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score every purchasing customer for the no-star circle niche with a logistic model of marketing's labels.

    About a fifth of the labeled customers, chosen by a hash of the id,
    are held out; the model is fitted on the other labeled customers.
    """
    features = customer_design_features(purchases)
    labels = accounts.select("customer_id", F.col("circle_lover").alias("_label"))
    customers = features.join(labels, "customer_id", "left").select(
        "*",
        F.col("_label").isNotNull().alias("labeled"),
        (F.col("_label").isNotNull() & held_out("customer_id")).alias("in_test"),
    )
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(customers)
    train = assembled.where(F.col("labeled") & ~F.col("in_test")).withColumn("label", F.col("_label").cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100).fit(train)
    scored = model.transform(assembled)
    p = vector_to_array("probability").getItem(1)
    return scored.select(
        "customer_id",
        "labeled",
        "in_test",
        p.alias("p_circle_lover"),
        (p >= 0.5).alias("predicted"),
    )


def held_out_auc(scores: DataFrame, accounts: DataFrame) -> float:
    """Area under the ROC curve of the held-out customers' scores against their labels."""
    test = scores.where("in_test").join(accounts.select("customer_id", "circle_lover"), "customer_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_circle_lover", labelCol="label")
    return evaluator.evaluate(test.withColumn("label", F.col("circle_lover").cast("double")))


def taste_clusters(purchases: DataFrame, k: int = 4, features: int = 256, seed: int = 7) -> DataFrame:
    """Segment customers by the design words they buy, with k-means on per-customer word shares.

    A customer is described by the share of their purchases whose design
    contains a word, for every word of every design; words are hashed to
    ``features`` positions, so the vectors keep their size however many words
    there are. Output per customer: the segment, purchases, star and
    circle-niche flags, and the word that sets the segment apart most.
    """
    spoken = F.array_distinct(F.split(F.trim(F.lower("shoe_description")), r"\s+"))
    words = stored(
        purchases.select("customer_id", F.explode(spoken).alias("word")).groupBy("customer_id", "word").agg(F.count("*").alias("n")),
        "customer-words",
    )
    position = F.pmod(F.xxhash64("word"), F.lit(features)).cast("int")
    counts = words.groupBy("customer_id", position.alias("at")).agg(F.sum("n").alias("n"))
    counts = counts.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("_counts"))
    customers = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.when(is_star(), 1)).alias("_star"),
        F.count(F.when(is_circle(), 1)).alias("_circle"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(features - 1)),
        lambda at: F.coalesce(F.try_element_at("_counts", at), F.lit(0)) / F.col("purchases"),
    )
    data = customers.join(counts, "customer_id", "left").withColumn("_shares", array_to_vector(shares))
    # most shares are zero, and the assembler leaves them out: k-means keeps and rereads all vectors in every round
    data = VectorAssembler(inputCols=["_shares"], outputCol="features").transform(data).drop("_shares")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(data)
    segmented = stored(model.transform(data).drop("features", "_counts"), "taste-segments")

    # a word sets a segment apart by how far its share there exceeds its share overall, in standard deviations
    sizes = segmented.groupBy("segment").agg(F.sum("purchases").alias("size"))
    said = words.join(segmented.select("customer_id", "segment"), "customer_id").groupBy("segment", "word").agg(F.sum("n").alias("n"))
    overall = Window.partitionBy("word")
    share = F.sum("n").over(overall) / F.lit(segmented.agg(F.sum("purchases")).first()[0])
    lead = (F.col("n") / F.col("size") - share) / F.sqrt(share * (1 - share) + 1e-9)
    labels = said.join(sizes, "segment").select("segment", "word", lead.alias("lead")).groupBy("segment")
    labels = labels.agg(F.max_by("word", F.struct("lead", "word")).alias("segment_word"))
    return segmented.join(labels, "segment", "left").select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("purchases").cast("bigint").alias("purchases"),
        (F.col("_star") > 0).alias("bought_star"),
        ((F.col("_star") == 0) & (F.col("_circle") > 0)).alias("circle_niche"),
        "segment_word",
    )
