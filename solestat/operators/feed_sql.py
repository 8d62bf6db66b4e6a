"""DuckDB SQL stating what the feed queries return, over a ``purchase_feed`` view."""

from solestat.operators.summary_sql import summary_of

_PURCHASE = "customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating"

_OK = """customer_id IS NOT NULL AND customer_name IS NOT NULL AND purchase_date IS NOT NULL
  AND shoe_description IS NOT NULL AND shoe_price IS NOT NULL AND shoe_rating IS NOT NULL
  AND NOT isnan(shoe_price) AND NOT isnan(shoe_rating)"""

FEED_ACCEPTED = f"SELECT * FROM purchase_feed WHERE {_OK}"

FEED_REPAIR = """
WITH a AS (SELECT customer_id AS id, account_name, trim(regexp_replace(lower(nfc_normalize(account_name)), '\\s+', ' ', 'g'), ' ') AS k
           FROM customer_accounts),
one AS (SELECT k, min(id) AS id FROM a WHERE k <> '' GROUP BY k HAVING count(*) = 1),
f AS (SELECT p.*, CASE WHEN p.customer_name IS NULL THEN a.account_name END AS fixed_name,
             CASE WHEN p.customer_id IS NULL THEN one.id END AS fixed_id,
             CASE WHEN shoe_rating > 10 AND shoe_rating <= 100 THEN shoe_rating / 10 END AS fixed_rating
      FROM purchase_feed p LEFT JOIN a ON a.id = p.customer_id
      LEFT JOIN one ON one.k = trim(regexp_replace(lower(nfc_normalize(p.customer_name)), '\\s+', ' ', 'g'), ' ')),
m AS (SELECT batch_id, arrived_at, coalesce(fixed_id, customer_id) AS customer_id, coalesce(fixed_name, customer_name) AS customer_name,
             purchase_date, shoe_description, shoe_price, coalesce(fixed_rating, shoe_rating) AS shoe_rating,
             list_filter([CASE WHEN fixed_id IS NOT NULL THEN 'customer_id' END, CASE WHEN fixed_name IS NOT NULL THEN 'customer_name' END,
                          CASE WHEN fixed_rating IS NOT NULL THEN 'shoe_rating' END], lambda x: x IS NOT NULL) AS repaired
      FROM f)
SELECT * FROM m
WHERE len(repaired) > 0 AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND purchase_date IS NOT NULL
  AND shoe_description IS NOT NULL AND shoe_price IS NOT NULL AND shoe_rating IS NOT NULL
  AND NOT isnan(shoe_price) AND NOT isnan(shoe_rating)
"""

FEED_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN customer_name IS NULL THEN 'null_customer_name'
    WHEN purchase_date IS NULL THEN 'null_purchase_date'
    WHEN shoe_description IS NULL THEN 'null_shoe_description'
    WHEN shoe_price IS NULL THEN 'null_shoe_price'
    WHEN isnan(shoe_price) THEN 'nan_shoe_price'
    WHEN shoe_rating IS NULL THEN 'null_shoe_rating'
    WHEN isnan(shoe_rating) THEN 'nan_shoe_rating'
  END AS reason
  FROM purchase_feed
) WHERE reason IS NOT NULL
"""

FEED_BATCH_REPORT = f"""
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce({_OK}, false)) AS rejected,
       count(*) FILTER (WHERE coalesce({_OK}, false)
                        AND purchase_date - DATE '1970-01-01' < floor(epoch_us(arrived_at) / 86400000000)) AS late_rows,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM purchase_feed GROUP BY batch_id
"""

LATE_FEED_AGE_PROFILE = f"""
WITH a AS (
  SELECT batch_id,
         CAST(floor(epoch_us(arrived_at) / 86400000000) AS BIGINT) - (purchase_date - DATE '1970-01-01') AS age_days
  FROM purchase_feed WHERE {_OK}
), c AS (SELECT batch_id, age_days, count(*) AS rows FROM a GROUP BY batch_id, age_days)
SELECT batch_id, age_days, rows, sum(rows) OVER (PARTITION BY batch_id) AS batch_rows,
       sum(rows) OVER (PARTITION BY batch_id ORDER BY age_days) / sum(rows) OVER (PARTITION BY batch_id) AS share_at_most
FROM c
"""

CUSTOMER_FEED_LATENESS = f"""
WITH a AS (
  SELECT customer_id,
         CAST(floor(epoch_us(arrived_at) / 86400000000) AS BIGINT) - (purchase_date - DATE '1970-01-01') AS age_days
  FROM purchase_feed WHERE {_OK}
)
SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE age_days > 0) AS late_rows,
       max(age_days) AS max_age_days, count(*) FILTER (WHERE age_days > 0) / count(*) AS late_share
FROM a GROUP BY customer_id
"""

FEED_DEDUP = f"""
SELECT {_PURCHASE}, min(arrived_at) AS first_arrived_at,
       first(batch_id ORDER BY arrived_at, batch_id) AS first_batch_id, count(*) AS deliveries
FROM purchase_feed GROUP BY ALL
"""

UNKNOWN_CUSTOMER_FEED_ROWS = """
SELECT f.* FROM purchase_feed f
WHERE f.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_accounts a WHERE a.customer_id = f.customer_id)
"""

ACCEPTED_PURCHASES = f"SELECT {_PURCHASE} FROM purchase_feed WHERE {_OK}"


def _row(key: str) -> str:
    return (
        f"CASE WHEN {key} IS NOT NULL THEN {{'customer_id': {key}.customer_id, 'customer_name': {key}.customer_name, "
        f"'purchase_date': {key}.purchase_date, 'shoe_description': {key}.shoe_description, "
        f"'shoe_price': {key}.shoe_price, 'shoe_rating': {key}.shoe_rating}} END"
    )


def _partials(keys: str) -> str:
    return f"""
WITH p AS (
  SELECT *, contains(shoe_description, 'star') AS is_star,
         contains(shoe_description, 'circle') AND NOT contains(shoe_description, 'star') AS is_circle,
         {{'shoe_rating': shoe_rating, 'purchase_date': purchase_date, 'shoe_description': shoe_description,
          'shoe_price': shoe_price, 'customer_name': customer_name, 'customer_id': customer_id}} AS k
  FROM purchase_feed WHERE {_OK}
), g AS (
  SELECT {keys}, count(*) AS rows, CAST(sum(CAST(shoe_price AS DECIMAL(38, 9))) AS DOUBLE) AS price_sum,
         min(purchase_date) AS first_date, max(k) AS hi, min(k) AS lo, max(k) FILTER (WHERE is_star) AS star_hi,
         bool_or(is_star) AS has_star,
         coalesce(list(DISTINCT shoe_description ORDER BY shoe_description) FILTER (WHERE is_circle),
                  []::VARCHAR[]) AS designs
  FROM p GROUP BY {keys}
)
SELECT {keys}, rows, price_sum, first_date, {_row('hi')} AS best, {_row('lo')} AS worst,
       {_row('star_hi')} AS best_star, has_star, CASE WHEN NOT has_star THEN designs END AS circle_designs
FROM g
"""


PARTIAL_SUMMARY = _partials("batch_id, customer_id, customer_name")

MERGED_PARTIALS = _partials("customer_id, customer_name")

FEED_SUMMARY = summary_of(ACCEPTED_PURCHASES)

INCREMENTAL_SUMMARY = summary_of(f"SELECT {_PURCHASE} FROM purchases UNION ALL {ACCEPTED_PURCHASES}")
