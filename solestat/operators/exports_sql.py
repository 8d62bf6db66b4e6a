"""DuckDB SQL stating what the till export queries return, over a ``store_exports`` view."""

from solestat.operators.feed_sql import ACCEPTED_PURCHASES
from solestat.operators.summary_sql import summary_of

_FIRST = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_no ORDER BY exported_at) AS k,
         count(*) OVER (PARTITION BY receipt_no) AS exports
  FROM store_exports
), firsts AS (SELECT * FROM ranked WHERE k = 1)"""

PURCHASE_CONFORMANCE = """
SELECT customer_id, customer_name, purchase_date, shoe_description,
       CAST(shoe_price AS DOUBLE) AS shoe_price, CAST(shoe_rating AS DOUBLE) AS shoe_rating
FROM store_exports
"""

STORE_EXPORT_DEDUP = f"""
WITH {_FIRST}
SELECT receipt_no, store_code, till_no, exported_at AS first_exported_at, customer_id, customer_name,
       purchase_date, shoe_description, shoe_price, shoe_rating, exports
FROM firsts
"""

STORE_DAILY_SALES = f"""
WITH {_FIRST}
SELECT store_code, purchase_date, count(*) AS receipts, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(CAST(shoe_price AS DOUBLE) AS DECIMAL(38, 24))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(CAST(shoe_rating AS DOUBLE) AS DECIMAL(38, 24))) AS DOUBLE) / count(*) AS average_rating
FROM firsts GROUP BY store_code, purchase_date
"""

TILL_EXPORT_MERGE = f"""
WITH {_FIRST}
SELECT receipt_no, store_code, exported_at AS first_exported_at, customer_id, customer_name, purchase_date,
       shoe_description, CAST(shoe_price AS DOUBLE) AS shoe_price, CAST(shoe_rating AS DOUBLE) AS shoe_rating
FROM firsts
"""

_RECEIPTS = f"""
SELECT customer_id, customer_name, purchase_date, shoe_description,
       CAST(shoe_price AS DOUBLE) AS shoe_price, CAST(shoe_rating AS DOUBLE) AS shoe_rating
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_no ORDER BY exported_at) AS k FROM store_exports)
WHERE k = 1
"""

SUMMARY_ALL_SOURCES = summary_of(
    "SELECT customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating FROM purchases "
    f"UNION ALL {_RECEIPTS} UNION ALL {ACCEPTED_PURCHASES}"
)
