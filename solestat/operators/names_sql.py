"""DuckDB SQL stating what the name spelling queries return, over a ``purchases`` view.

The spelling distance has no statement here: DuckDB's edit distance counts UTF-8 bytes, not code points.
"""


def _key(column: str) -> str:
    """A spelling's name key: NFC form, lower case, white space runs made one space, outer spaces removed."""
    return f"trim(regexp_replace(lower(nfc_normalize({column})), '\\s+', ' ', 'g'), ' ')"


NORMALIZED_CUSTOMER_NAMES = f"""
WITH s AS (SELECT customer_id, customer_name, count(*) AS n, {_key('customer_name')} AS k
           FROM purchases GROUP BY customer_id, customer_name),
k AS (SELECT customer_id, k, sum(n) AS n, count(*) AS exact FROM s GROUP BY customer_id, k)
SELECT customer_id,
       first(k ORDER BY n DESC, k) AS usual_key,
       max(n) AS usual_key_rows,
       coalesce(list(k ORDER BY k) FILTER (WHERE k <> (SELECT first(k2.k ORDER BY k2.n DESC, k2.k)
                                                        FROM k k2 WHERE k2.customer_id = k.customer_id)),
                []) AS key_variants,
       sum(exact) AS spellings
FROM k GROUP BY customer_id
"""

SHARED_SPELLING_GROUPS = f"""
WITH RECURSIVE
sp AS (SELECT DISTINCT customer_id, {_key('customer_name')} AS k FROM purchases),
sk AS (SELECT k FROM sp WHERE k <> '' GROUP BY k HAVING count(*) >= 2),
e AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y
      FROM sp a JOIN sp b ON a.k = b.k AND a.k IN (SELECT k FROM sk) WHERE a.customer_id <> b.customer_id),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x),
g AS (SELECT x AS customer_id, least(x, min(y)) AS group_id FROM reach GROUP BY x),
sizes AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id),
shared AS (SELECT customer_id, count(*) AS shared_keys FROM sp WHERE k IN (SELECT k FROM sk) GROUP BY customer_id)
SELECT g.customer_id, g.group_id, sizes.group_size, shared.shared_keys
FROM g JOIN sizes USING (group_id) JOIN shared USING (customer_id)
"""
