"""DuckDB SQL stating what the account checks return, over ``purchases`` and ``customer_accounts`` views."""

ACCOUNTS_WITHOUT_PURCHASES = """
SELECT customer_id, account_name, signup_date FROM customer_accounts a
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = a.customer_id)
"""

USUAL_NAME_ACCURACY = """
WITH s AS (SELECT customer_id, customer_name, count(*) AS n FROM purchases GROUP BY ALL),
g AS (
  SELECT s.customer_id, a.account_name, sum(n) AS total_purchases,
         sum(CASE WHEN s.customer_name = a.account_name THEN n ELSE 0 END) AS account_name_rows,
         max(n) AS top_name_rows
  FROM s LEFT JOIN customer_accounts a USING (customer_id) GROUP BY s.customer_id, a.account_name
)
SELECT *, CASE WHEN account_name IS NOT NULL
               THEN account_name_rows = top_name_rows AND account_name_rows > 0 END AS usual_is_account
FROM g
"""

NICHE_LABEL_AGREEMENT = """
WITH c AS (
  SELECT customer_id,
         count(*) FILTER (WHERE contains(shoe_description, 'star')) AS star_rows,
         count(*) FILTER (WHERE contains(shoe_description, 'circle')
                          AND NOT contains(shoe_description, 'star')) AS circle_rows
  FROM purchases GROUP BY customer_id
)
SELECT customer_id, a.circle_lover AS label, circle_rows > 0 AND star_rows = 0 AS by_rule,
       a.circle_lover = (circle_rows > 0 AND star_rows = 0) AS agrees, star_rows, circle_rows
FROM c JOIN customer_accounts a USING (customer_id) WHERE a.circle_lover IS NOT NULL
"""
