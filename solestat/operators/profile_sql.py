"""DuckDB SQL stating what the exact profile queries return, over a ``purchases`` view."""

PURCHASE_BOUNDS = """
SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id,
       min(purchase_date) AS min_purchase_date, max(purchase_date) AS max_purchase_date,
       min(shoe_price) AS min_shoe_price, max(shoe_price) AS max_shoe_price,
       min(shoe_rating) AS min_shoe_rating, max(shoe_rating) AS max_shoe_rating
FROM purchases
"""

RATING_DISTRIBUTION = """
WITH per AS (
  SELECT shoe_rating, count(*) AS purchases, count(DISTINCT customer_id) AS customers
  FROM purchases GROUP BY shoe_rating
)
SELECT shoe_rating, purchases, customers,
       sum(purchases) OVER (ORDER BY shoe_rating) / (SELECT count(*) FROM purchases) AS cumulative_share
FROM per
"""

MONTHLY_PURCHASE_STATS = """
WITH firsts AS (SELECT customer_id, min(purchase_date) AS first_date FROM purchases GROUP BY customer_id),
new AS (SELECT date_trunc('month', first_date)::DATE AS month, count(*) AS new_customers FROM firsts GROUP BY 1),
per AS (
  SELECT date_trunc('month', purchase_date)::DATE AS month, count(*) AS purchases,
         count(DISTINCT customer_id) AS customers,
         sum(CAST(shoe_price AS DECIMAL(38, 9))) AS revenue,
         sum(CAST(shoe_rating AS DECIMAL(38, 9))) AS ratings
  FROM purchases GROUP BY 1
)
SELECT per.month, purchases, customers, coalesce(new_customers, 0) AS new_customers,
       CAST(revenue AS DOUBLE) AS revenue, CAST(revenue AS DOUBLE) / purchases AS average_price,
       CAST(ratings AS DOUBLE) / purchases AS average_rating
FROM per LEFT JOIN new USING (month)
"""

TOP_SPENDERS = """
WITH spend AS (
  SELECT customer_id, round(sum(CAST(shoe_price AS DECIMAL(38, 9))), 2) AS total_spend, count(*) AS purchases
  FROM purchases GROUP BY customer_id
), ranked AS (
  SELECT customer_id, CAST(total_spend AS DOUBLE) AS total_spend, purchases,
         CAST(rank() OVER (ORDER BY total_spend DESC) AS INTEGER) AS spend_rank
  FROM spend
)
SELECT * FROM ranked WHERE spend_rank <= 100
"""

NAME_FREQUENCIES = """
SELECT customer_id, customer_name, count(*) AS name_rows FROM purchases GROUP BY customer_id, customer_name
"""

NAME_RANKING = """
WITH f AS (SELECT customer_id, customer_name, count(*) AS name_rows FROM purchases GROUP BY ALL)
SELECT customer_id, customer_name, name_rows,
       rank() OVER (PARTITION BY customer_id ORDER BY name_rows DESC) AS name_rank,
       rank() OVER (PARTITION BY customer_id ORDER BY name_rows DESC) = 1 AS is_usual
FROM f
"""

PURCHASES_BY_RATING = """
SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY shoe_rating) AS rating_rank,
       count(*) OVER (PARTITION BY customer_id) AS rows_of_customer
FROM purchases
"""

PURCHASE_REPEATS = """
SELECT customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating, count(*) AS occurrences
FROM purchases GROUP BY ALL HAVING count(*) >= 2
"""

DISTINCT_DESIGNS = """
SELECT shoe_description, count(*) AS purchases, count(DISTINCT customer_id) AS customers,
       contains(shoe_description, 'star') AS is_star,
       contains(shoe_description, 'circle') AND NOT contains(shoe_description, 'star') AS is_circle,
       CAST(length(shoe_description) AS INTEGER) AS length
FROM purchases GROUP BY shoe_description
"""

CIRCLE_DESIGN_POPULARITY = """
WITH f AS (
  SELECT *, contains(shoe_description, 'star') AS is_star,
         contains(shoe_description, 'circle') AND NOT contains(shoe_description, 'star') AS is_circle
  FROM purchases
), niche AS (
  SELECT customer_id FROM f GROUP BY customer_id
  HAVING count(*) FILTER (WHERE is_star) = 0 AND count(*) FILTER (WHERE is_circle) > 0
), per AS (
  SELECT shoe_description, count(DISTINCT customer_id) AS customers, count(*) AS purchases
  FROM f WHERE is_circle AND customer_id IN (SELECT customer_id FROM niche) GROUP BY shoe_description
)
SELECT shoe_description, customers, purchases, rank() OVER (ORDER BY customers DESC) AS popularity_rank FROM per
"""
