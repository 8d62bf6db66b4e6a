"""DuckDB SQL stating what the monthly reports return, over the views ``purchases`` and ``purchase_feed``."""

MONTHLY_SALES_RESTATEMENT = """
WITH f AS (SELECT date_trunc('month', purchase_date) AS s, date_trunc('month', min(arrived_at) AT TIME ZONE 'UTC') AS a, shoe_price AS p
           FROM purchase_feed
           WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND purchase_date IS NOT NULL
             AND shoe_description IS NOT NULL AND shoe_price IS NOT NULL AND shoe_rating IS NOT NULL
             AND NOT isnan(shoe_price) AND NOT isnan(shoe_rating)
           GROUP BY customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating),
m AS (SELECT DISTINCT s, a FROM f)
SELECT s::DATE AS sales_month, a::DATE AS arrival_month,
       (SELECT count(*) FROM f WHERE f.s = m.s AND f.a = m.a) AS added_purchases,
       (SELECT sum(p::DECIMAL(18, 4)) FROM f WHERE f.s = m.s AND f.a = m.a)::DOUBLE AS added_revenue,
       (SELECT count(*) FROM f WHERE f.s = m.s AND f.a <= m.a)
         + (SELECT count(*) FROM purchases WHERE date_trunc('month', purchase_date) = m.s) AS purchases,
       ((SELECT sum(p::DECIMAL(18, 4)) FROM f WHERE f.s = m.s AND f.a <= m.a)
         + coalesce((SELECT sum(shoe_price::DECIMAL(18, 4)) FROM purchases WHERE date_trunc('month', purchase_date) = m.s), 0))::DOUBLE AS revenue
FROM m
"""

NICHE_GROWTH = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(purchase_date)), date_trunc('month', max(purchase_date)),
                                              INTERVAL 1 MONTH))::DATE AS month FROM purchases),
state AS (SELECT month, customer_id,
                 bool_or(contains(shoe_description, 'circle')) AND NOT bool_or(contains(shoe_description, 'star')) AS niche
          FROM months JOIN purchases ON purchase_date < month + INTERVAL 1 MONTH GROUP BY month, customer_id),
moves AS (SELECT s.*, coalesce(b.niche, false) AS before
          FROM state s LEFT JOIN state b ON b.customer_id = s.customer_id AND b.month = s.month - INTERVAL 1 MONTH)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE niche) AS in_niche,
       count(*) FILTER (WHERE niche AND NOT before) AS joined, count(*) FILTER (WHERE before AND NOT niche) AS left_niche,
       count(*) FILTER (WHERE niche) / count(*) AS niche_share
FROM moves GROUP BY month
"""

COHORT_RETENTION = """
WITH c AS (SELECT customer_id, date_trunc('month', min(purchase_date)) AS cohort FROM purchases GROUP BY customer_id),
p AS (SELECT cohort, customer_id, date_trunc('month', purchase_date) AS month, shoe_price FROM purchases JOIN c USING (customer_id)),
cells AS (SELECT cohort, count(*) AS n, unnest(generate_series(cohort, (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS month
          FROM c GROUP BY cohort)
SELECT cohort::DATE AS cohort, date_diff('month', cohort, month)::INT AS months_since, n AS cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / n AS retention,
       coalesce(sum(shoe_price::DECIMAL(18, 4)), 0)::DOUBLE AS revenue
FROM cells LEFT JOIN p USING (cohort, month) GROUP BY cohort, month, n
"""
