"""DuckDB SQL stating the final results of the feed streaming jobs, over a ``purchase_feed`` view."""

from solestat.operators.feed_sql import _OK, _PURCHASE, FEED_SUMMARY

# Accepted rows in the purchases layout, once per input occurrence.
STREAMING_FEED_INGEST = f"SELECT {_PURCHASE} FROM purchase_feed WHERE {_OK}"

# Rows per whole UTC arrival hour; customers are distinct non-NULL ids; late rows are accepted rows
# whose purchase day lies before the UTC day of arrival.
STREAMING_HOURLY_FEED_COUNTS = f"""
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS rows,
       count(*) FILTER (WHERE coalesce({_OK}, false)) AS accepted,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE coalesce({_OK}, false)
                        AND purchase_date - DATE '1970-01-01' < floor(epoch_us(arrived_at) / 86400000000)) AS late
FROM (SELECT *, floor(epoch_us(arrived_at) / 3600000000)::BIGINT AS h FROM purchase_feed)
GROUP BY h
"""

# One row per distinct purchase (NULL equal to NULL, NaN equal to NaN): its earliest arrival.
STREAMING_FEED_DEDUP = f"""
SELECT first_row.batch_id, first_row.arrived_at, {_PURCHASE}
FROM (
  SELECT {_PURCHASE}, min({{'arrived_at': arrived_at, 'batch_id': batch_id}}) AS first_row
  FROM purchase_feed GROUP BY ALL
)
"""

# The ten-column summary of the accepted feed, as the batch computation states it.
STREAMING_FEED_SUMMARY = FEED_SUMMARY

# Distinct accepted rows rated below all earlier ratings of their customer, in the purchases and in the feed.
STREAMING_WORST_SHOE_ALERTS = f"""
WITH h AS (SELECT customer_id, min(shoe_rating) FILTER (WHERE NOT isnan(shoe_rating)) AS low FROM purchases GROUP BY customer_id),
f AS (SELECT DISTINCT batch_id, arrived_at, {_PURCHASE} FROM purchase_feed WHERE {_OK}),
r AS (SELECT f.*, least(h.low, min(shoe_rating) OVER (PARTITION BY f.customer_id ORDER BY epoch_us(arrived_at)
                                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_worst
      FROM f LEFT JOIN h ON h.customer_id = f.customer_id)
SELECT * FROM r WHERE shoe_rating < previous_worst
"""
