"""DuckDB SQL stating what the design vocabulary queries return, over ``purchases`` and ``design_catalog`` views.

Means are exact sums (prices in cents, ratings in tenths) over counts, so they do not depend on summation order.
"""

# Each purchases row with a row number and its words: split at white space, empty pieces dropped, lower case.
_WORDS = r"""
r AS (
  SELECT row_number() OVER () AS rid, *,
         list_filter(string_split_regex(lower(shoe_description), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS ws
  FROM purchases
)"""

DESIGN_TOKEN_COUNTS = f"""
WITH {_WORDS},
w AS (SELECT rid, unnest(ws) AS w FROM r),
c AS (SELECT w, count(*) AS occurrences, count(DISTINCT rid) AS rows_with FROM w GROUP BY w)
SELECT d.token, d.kind, coalesce(c.occurrences, 0) AS occurrences, coalesce(c.rows_with, 0) AS rows_with
FROM design_catalog d LEFT JOIN c ON c.w = lower(d.token)
"""

SHAPE_EFFECTS = f"""
WITH {_WORDS},
s AS (SELECT token AS shape FROM design_catalog WHERE kind = 'shape'),
f AS (SELECT s.shape, r.shoe_price, r.shoe_rating, list_contains(r.ws, lower(s.shape)) AS has FROM s CROSS JOIN r)
SELECT s.shape,
       count(f.has) FILTER (WHERE f.has) AS with_rows,
       count(f.has) FILTER (WHERE NOT f.has) AS without_rows,
       sum(f.shoe_price::DECIMAL(38, 9)) FILTER (WHERE f.has)::DOUBLE
         / count(f.has) FILTER (WHERE f.has) AS avg_price_with,
       sum(f.shoe_rating::DECIMAL(38, 9)) FILTER (WHERE f.has)::DOUBLE
         / count(f.has) FILTER (WHERE f.has) AS avg_rating_with,
       sum(f.shoe_price::DECIMAL(38, 9)) FILTER (WHERE NOT f.has)::DOUBLE
         / count(f.has) FILTER (WHERE NOT f.has) AS avg_price_without,
       sum(f.shoe_rating::DECIMAL(38, 9)) FILTER (WHERE NOT f.has)::DOUBLE
         / count(f.has) FILTER (WHERE NOT f.has) AS avg_rating_without
FROM s LEFT JOIN f ON f.shape = s.shape
GROUP BY s.shape
"""

SHAPE_PAIRS = f"""
WITH {_WORDS},
s AS (SELECT token FROM design_catalog WHERE kind = 'shape'),
pairs AS (SELECT a.token AS shape_a, b.token AS shape_b FROM s a CROSS JOIN s b WHERE a.token < b.token),
f AS (
  SELECT p.shape_a, p.shape_b, list_contains(r.ws, lower(p.shape_a)) AS ha, list_contains(r.ws, lower(p.shape_b)) AS hb
  FROM pairs p CROSS JOIN r
),
c AS (
  SELECT p.shape_a, p.shape_b,
         count(f.ha) FILTER (WHERE f.ha AND f.hb) AS rows_with_both,
         count(f.ha) FILTER (WHERE f.ha) AS rows_with_a,
         count(f.hb) FILTER (WHERE f.hb) AS rows_with_b
  FROM pairs p LEFT JOIN f ON f.shape_a = p.shape_a AND f.shape_b = p.shape_b
  GROUP BY p.shape_a, p.shape_b
)
SELECT *, CASE WHEN rows_with_a > 0 AND rows_with_b > 0
               THEN rows_with_both * (SELECT count(*) FROM purchases)::DOUBLE / (rows_with_a * rows_with_b) END AS lift
FROM c
"""

DESIGN_GRAMMAR_VIOLATIONS = r"""
WITH cat AS (
  SELECT list(token) AS tokens, list(token) FILTER (WHERE kind = 'color') AS colors,
         list(token) FILTER (WHERE kind = 'shape') AS shapes
  FROM design_catalog
),
p AS (
  SELECT purchases.*, string_split(shoe_description, ' ') AS parts, cat.*
  FROM purchases CROSS JOIN cat
)
SELECT customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating, reason FROM (
  SELECT *, CASE
    WHEN shoe_description = '' THEN 'empty'
    WHEN regexp_matches(shoe_description, '^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$|  |[\t\n\x0B\f\r]') THEN 'white_space'
    WHEN len(list_filter(parts, lambda w: NOT list_contains(tokens, w))) > 0 THEN 'unknown_word'
    WHEN NOT regexp_matches(
      array_to_string(list_transform(parts, lambda w: CASE WHEN list_contains(colors, w) THEN 'c'
                                                      WHEN list_contains(shapes, w) THEN 's' END), ''),
      '^(c|(cs)+)$') THEN 'bad_order'
  END AS reason
  FROM p
) WHERE reason IS NOT NULL
"""

STORE_DESIGN_MIX = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receipt_no ORDER BY exported_at) AS k FROM store_exports
), r AS (
  SELECT store_code, CAST(CAST(shoe_price AS DOUBLE) AS DECIMAL(38, 24)) AS p,
         list_filter(string_split_regex(lower(shoe_description), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS ws
  FROM ranked WHERE k = 1
), t AS (SELECT store_code, count(*) AS receipts, sum(p) AS revenue FROM r GROUP BY store_code),
c AS (
  SELECT r.store_code, d.token, d.kind, count(*) AS receipts_with, sum(r.p) AS revenue_with
  FROM r JOIN design_catalog d ON list_contains(r.ws, lower(d.token))
  GROUP BY r.store_code, d.token, d.kind
)
SELECT c.store_code, c.token, c.kind, c.receipts_with, t.receipts,
       c.receipts_with / t.receipts AS receipt_share,
       CAST(c.revenue_with AS DOUBLE) AS revenue_with,
       CASE WHEN t.revenue <> 0 THEN CAST(c.revenue_with AS DOUBLE) / CAST(t.revenue AS DOUBLE) END AS revenue_share
FROM c JOIN t USING (store_code)
"""
