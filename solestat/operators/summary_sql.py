"""DuckDB SQL stating what the summary queries return, over a ``purchases`` view.

Used by the tests as an independent statement of each result. Ties are
broken the same way as the library: the highest (lowest) rating wins, then
the later (earlier) date, description, price and name; the most frequent
spelling wins, the smallest on ties.
"""

# Star / circle flags and the rating-ordered row key, shared by the statements below.
_FLAGGED = """
p AS (
  SELECT *,
         contains(shoe_description, 'star') AS is_star,
         contains(shoe_description, 'circle') AND NOT contains(shoe_description, 'star') AS is_circle,
         {'shoe_rating': shoe_rating, 'purchase_date': purchase_date, 'shoe_description': shoe_description,
          'shoe_price': shoe_price, 'customer_name': customer_name, 'customer_id': customer_id} AS k
  FROM purchases
)"""


def _row(key: str) -> str:
    return (
        f"CASE WHEN {key} IS NOT NULL THEN {{'customer_id': {key}.customer_id, 'customer_name': {key}.customer_name, "
        f"'purchase_date': {key}.purchase_date, 'shoe_description': {key}.shoe_description, "
        f"'shoe_price': {key}.shoe_price, 'shoe_rating': {key}.shoe_rating}} END"
    )


_NAMES = """
names AS (
  SELECT customer_id, customer_name, count(*) AS n FROM purchases GROUP BY customer_id, customer_name
),
usual AS (
  SELECT customer_id, first(customer_name ORDER BY n DESC, customer_name) AS usual_name,
         max(n) AS usual_rows, count(*) AS distinct_names
  FROM names GROUP BY customer_id
),
variants AS (
  SELECT u.customer_id,
         coalesce(list(nm.customer_name ORDER BY nm.customer_name)
                  FILTER (WHERE nm.customer_name <> u.usual_name), []::VARCHAR[]) AS name_variants
  FROM usual u JOIN names nm USING (customer_id) GROUP BY u.customer_id
)"""

_CORE = """
core AS (
  SELECT customer_id,
         min(purchase_date) AS first_purchase_date,
         count(*) AS total_purchases,
         CAST(sum(CAST(shoe_price AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS average_price,
         max(k) AS hi, min(k) AS lo,
         max(k) FILTER (WHERE is_star) AS star_hi,
         min(k) FILTER (WHERE is_star) AS star_lo,
         count(*) FILTER (WHERE is_star) AS star_rows,
         count(*) FILTER (WHERE is_circle) AS circle_rows,
         list(DISTINCT shoe_description ORDER BY shoe_description) FILTER (WHERE is_circle) AS designs
  FROM p GROUP BY customer_id
)"""


def _summary(best: str, worst: str, star: str, circles: str, source: str | None = None) -> str:
    purchases = f"purchases AS ({source})," if source else ""
    return f"""
WITH {purchases} {_FLAGGED}, {_NAMES}, {_CORE}
SELECT c.customer_id, u.usual_name AS customer_name, v.name_variants, c.first_purchase_date,
       c.total_purchases, c.average_price,
       {_row(best)} AS best_shoe, {_row(worst)} AS worst_shoe, {_row(star)} AS best_star_shoe,
       {circles} AS circle_lover_designs
FROM core c JOIN usual u USING (customer_id) JOIN variants v USING (customer_id)
"""


CUSTOMER_SUMMARY = _summary(
    "c.hi", "c.lo", "c.star_hi", "CASE WHEN c.star_rows = 0 AND c.circle_rows > 0 THEN c.designs END"
)

# the same with designs told by whole words in any case
WHOLE_WORD_SUMMARY = CUSTOMER_SUMMARY
for _word in ("star", "circle"):
    WHOLE_WORD_SUMMARY = WHOLE_WORD_SUMMARY.replace(
        f"contains(shoe_description, '{_word}')",
        f"list_contains(string_split_regex(lower(shoe_description), '\\s+'), '{_word}')",
    )

CUSTOMER_SUMMARY_V1 = _summary(
    "c.lo", "c.hi", "c.star_lo", "CASE WHEN c.star_rows = 0 THEN coalesce(c.designs, []::VARCHAR[]) END"
)



def summary_of(source: str) -> str:
    """The documented-rules summary over the rows of ``source`` (a SELECT of the six purchase columns)."""
    return _summary(
        "c.hi", "c.lo", "c.star_hi", "CASE WHEN c.star_rows = 0 AND c.circle_rows > 0 THEN c.designs END", source
    )


SUMMARY_PREVIEW = f"SELECT * FROM ({CUSTOMER_SUMMARY}) ORDER BY customer_id LIMIT 20"

CUSTOMER_NAMES = f"""
WITH {_NAMES}
SELECT u.customer_id, u.usual_name, u.usual_rows AS usual_name_rows, u.distinct_names, v.name_variants
FROM usual u JOIN variants v USING (customer_id)
"""

PURCHASE_STATS = """
SELECT customer_id, count(*) AS total_purchases, min(purchase_date) AS first_purchase_date,
       CAST(sum(CAST(shoe_price AS DECIMAL(38, 9))) AS DOUBLE) / count(*) AS average_price
FROM purchases GROUP BY customer_id
"""

BEST_WORST_PURCHASES = f"""
WITH {_FLAGGED}, agg AS (SELECT customer_id, max(k) AS hi, min(k) AS lo FROM p GROUP BY customer_id)
SELECT customer_id, {_row('hi')} AS best_shoe, {_row('lo')} AS worst_shoe,
       hi.shoe_rating AS best_rating, lo.shoe_rating AS worst_rating
FROM agg
"""

BEST_STAR_PURCHASE = f"""
WITH {_FLAGGED}, agg AS (SELECT customer_id, max(k) AS s, count(*) AS star_rows FROM p WHERE is_star GROUP BY customer_id)
SELECT customer_id, {_row('s')} AS best_star_shoe, s.shoe_rating AS best_star_rating, star_rows FROM agg
"""

LOWEST_STAR_PURCHASE = f"""
WITH {_FLAGGED}, agg AS (SELECT customer_id, min(k) AS s, count(*) AS star_rows FROM p WHERE is_star GROUP BY customer_id)
SELECT customer_id, {_row('s')} AS lowest_star_shoe, s.shoe_rating AS lowest_star_rating, star_rows FROM agg
"""

CIRCLE_LOVER_DESIGNS = f"""
WITH {_FLAGGED}, {_CORE}
SELECT customer_id, designs AS circle_lover_designs, circle_rows
FROM core WHERE star_rows = 0 AND circle_rows > 0
"""

CIRCLE_LOVER_DESIGNS_V1 = f"""
WITH {_FLAGGED}, {_CORE}
SELECT customer_id, coalesce(designs, []::VARCHAR[]) AS circle_lover_designs, circle_rows
FROM core WHERE star_rows = 0
"""

SUMMARY_SHOE_ROWS = f"""
WITH {_FLAGGED}, agg AS (
  SELECT customer_id, max(k) AS best, min(k) AS worst, max(k) FILTER (WHERE is_star) AS best_star
  FROM p GROUP BY customer_id
), roles AS (
  SELECT 'best' AS role, best AS k FROM agg
  UNION ALL SELECT 'worst', worst FROM agg
  UNION ALL SELECT 'best_star', best_star FROM agg WHERE best_star IS NOT NULL
)
SELECT role, k.customer_id, k.customer_name, k.purchase_date, k.shoe_description, k.shoe_price, k.shoe_rating
FROM roles
"""

SUMMARY_RULES_DIFF = f"""
WITH {_FLAGGED}
SELECT customer_id, max(shoe_rating) AS best_rating_v2, min(shoe_rating) AS best_rating_v1,
       max(shoe_rating) <> min(shoe_rating) AS best_differs,
       max(shoe_rating) FILTER (WHERE is_star) AS star_rating_v2,
       min(shoe_rating) FILTER (WHERE is_star) AS star_rating_v1,
       coalesce(max(shoe_rating) FILTER (WHERE is_star) <> min(shoe_rating) FILTER (WHERE is_star), false)
         AS star_differs,
       count(*) FILTER (WHERE is_star) = 0 AND count(*) FILTER (WHERE is_circle) = 0 AS designs_differ
FROM p GROUP BY customer_id
"""

SUMMARY_SEGMENTS = f"""
WITH {_FLAGGED}, per AS (
  SELECT customer_id, count(*) AS n,
         CASE WHEN count(*) FILTER (WHERE is_star) > 0 THEN 'star'
              WHEN count(*) FILTER (WHERE is_circle) > 0 THEN 'circle' ELSE 'neither' END AS segment
  FROM p GROUP BY customer_id
), seg(segment) AS (VALUES ('star'), ('circle'), ('neither'))
SELECT seg.segment, count(per.customer_id) AS customers, coalesce(sum(per.n), 0)::BIGINT AS purchases
FROM seg LEFT JOIN per USING (segment) GROUP BY seg.segment
"""

STAR_PURCHASES = "SELECT * FROM purchases WHERE contains(shoe_description, 'star')"

CIRCLE_PURCHASES = (
    "SELECT * FROM purchases WHERE contains(shoe_description, 'circle') AND NOT contains(shoe_description, 'star')"
)

# Headline figures over the summary table.
SUMMARY_METRICS = f"""
SELECT count(*) AS customers, sum(total_purchases) AS purchases,
       sum(total_purchases) / count(*) AS purchases_per_customer,
       count(*) FILTER (WHERE best_star_shoe IS NOT NULL) / count(*) AS star_customer_share,
       count(*) FILTER (WHERE circle_lover_designs IS NOT NULL) / count(*) AS circle_lover_share,
       count(*) FILTER (WHERE len(name_variants) > 0) / count(*) AS name_variant_share,
       sum(average_price * total_purchases) / sum(total_purchases) AS mean_price,
       avg(best_shoe.shoe_rating) AS mean_best_rating,
       avg(worst_shoe.shoe_rating) AS mean_worst_rating
FROM ({CUSTOMER_SUMMARY})
"""
