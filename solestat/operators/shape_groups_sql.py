"""DuckDB SQL stating what the comparisons by combination of shapes return, over the views ``purchases`` and ``design_catalog``."""

_SHAPES = """
list_sort(list_filter((SELECT list(token) FROM design_catalog WHERE kind = 'shape'),
                      lambda t: list_contains(string_split_regex(lower(shoe_description), '\\s+'), lower(t))))
"""

UNUSUAL_PRICES = f"""
WITH p AS (SELECT *, {_SHAPES} AS shapes FROM purchases WHERE shoe_price <> 0 AND NOT isnan(shoe_price)),
u AS (SELECT shapes, median(shoe_price) AS usual_price FROM p GROUP BY shapes)
SELECT customer_id, customer_name, purchase_date, shoe_description, shoe_price, shoe_rating, usual_price
FROM p JOIN u USING (shapes) WHERE shoe_price > 2 * usual_price OR shoe_price < usual_price / 2
"""

OPEN_RATINGS = f"""
WITH p AS (SELECT date_trunc('quarter', purchase_date)::DATE AS quarter, {_SHAPES} AS shapes, shoe_rating, customer_id FROM purchases)
SELECT quarter, shapes, shoe_rating FROM p
WHERE (quarter, shapes) IN (SELECT (quarter, shapes) FROM p GROUP BY quarter, shapes HAVING count(DISTINCT customer_id) >= 5)
"""
