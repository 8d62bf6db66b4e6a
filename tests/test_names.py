"""Name keys, spelling distance and shared-spelling groups against plain Python versions."""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from solestat.operators import names
from solestat.operators.names_sql import NORMALIZED_CUSTOMER_NAMES, SHARED_SPELLING_GROUPS
from solestat.plans import names as name_plans
from tests.oracle import diff, duck_rows


def key(s: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).lower()).strip(" ")


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_key_cleans_case_space_and_accent_form(spark):
    # made-up spellings for the test: decomposed accent, tabs, doubled and outer spaces, upper case
    raw = ["  Ané \t LORIS ", "Ané Loris", "ÅSA", "åsa", "", "   "]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in raw], "s string").select(names.name_key("s")).collect()]
    assert got == [key(s) for s in raw]
    assert got[0] == got[1] and got[2] == got[3] and got[4] == got[5] == ""


def test_spelling_distance_matches_brute_force(spark, tables):
    folder = os.path.join(tables, "odd")
    got = name_plans.spelling_distance(spark, folder).collect()
    purchases = pd.read_parquet(os.path.join(folder, "purchases.parquet"))
    accounts = pd.read_parquet(os.path.join(folder, "customer_accounts.parquet"))
    joined = purchases.merge(accounts[["customer_id", "account_name"]], on="customer_id")
    counted = joined.groupby(["customer_id", "customer_name", "account_name"]).size().reset_index(name="rows")
    want = [
        (r.customer_id, r.customer_name, r.account_name, r.rows, edit_distance(r.customer_name, r.account_name),
         key(r.customer_name) == key(r.account_name))
        for r in counted.itertuples()
    ]
    problem = diff(got, want)
    assert not problem, problem
    assert all((r.distance == 0) == (r.customer_name == r.account_name) for r in got)


def test_edit_distance_counts_code_points(spark):
    # made-up names for the test: composed versus decomposed accent, and a swap of two letters
    rows = [("Réhal", "Réhal", 2), ("abc", "acb", 2), ("", "ab", 2), ("same", "same", 0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string")
    got = [r[0] for r in df.select(F.levenshtein("a", "b")).collect()]
    assert got == [d for _, _, d in rows]


def test_normalized_names_and_groups_match_sql(spark, tables):
    for table_set in ("sf0.001", "odd"):
        folder = os.path.join(tables, table_set)
        for query, sql in (
            (name_plans.normalized_customer_names, NORMALIZED_CUSTOMER_NAMES),
            (name_plans.shared_spelling_groups, SHARED_SPELLING_GROUPS),
        ):
            problem = diff(query(spark, folder).collect(), duck_rows(folder, sql))
            assert not problem, f"{query.__name__} on {table_set}:\n{problem}"


def test_groups_follow_links_transitively(spark):
    # made-up customers for the test: 1-2 share 'ann', 2-3 share 'bo', 3-4 share 'cy'; 5 is alone; 6-7 share 'dee'
    rows = [(1, "Ann"), (2, "ann "), (2, "Bo"), (3, "BO"), (3, "Cy"), (4, "cy"), (5, "Eve"), (6, "Dee"), (7, "DEE"),
            (5, "")]
    purchases = spark.createDataFrame(rows, "customer_id bigint, customer_name string")
    got = sorted(tuple(r) for r in names.shared_spelling_groups(purchases).collect())
    assert got == [(1, 1, 4, 1), (2, 1, 4, 2), (3, 1, 4, 2), (4, 1, 4, 1), (6, 6, 2, 1), (7, 6, 2, 1)]
