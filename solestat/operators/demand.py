"""How many purchases of the next quarter will hold each colored shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.operators.designs import vocabulary
from solestat.operators.recommendations import held_items


def colored_shape_demand(purchases: DataFrame, catalog: DataFrame, quarter: int = 90) -> DataFrame:
    """(color, shape, expected_purchases) for every catalog color and shape, ever bought together or not.

    All purchases of the next ``quarter`` days are expected to be those of the last ones, plus half of their growth
    over the quarter before. A colored shape gets the share of them that it had in the last four quarters, so that
    rare ones don't depend on a few weeks. Without two whole quarters in the table, no growth is assumed.
    """
    known = vocabulary(catalog)
    items = [(color, shape) for color in known.colors for shape in known.shapes]
    last, first = purchases.agg(F.max("purchase_date"), F.min("purchase_date")).first()
    age = F.date_diff(F.lit(last).cast("date"), "purchase_date")
    recent = purchases.where(age < 4 * quarter)
    now, before, year = recent.agg(F.count_if(age < quarter), F.count_if((age >= quarter) & (age < 2 * quarter)), F.count("*")).first()
    growth = (now - before) / 2 if last and (last - first).days >= 2 * quarter - 1 else 0
    expected = max(0.0, now + growth) / max(1, year)
    counts = recent.select(F.explode(held_items(items)).alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    grid = catalog.sparkSession.createDataFrame([(*item, " ".join(item).lower()) for item in items], "color string, shape string, item string")
    return grid.join(counts, "item", "left").select(
        "color", "shape", (F.coalesce("n", F.lit(0)) * F.lit(float(expected))).alias("expected_purchases")
    )
