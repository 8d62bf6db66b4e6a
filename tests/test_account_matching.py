"""Duplicate account candidates against a comparison of all pairs of names."""

from __future__ import annotations

import random
import re
import unicodedata
from itertools import combinations

import pytest

from solestat.operators.account_matching import duplicate_candidates, near_keys
from solestat.plans.accounts import duplicate_account_candidates


def key(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(accounts):
    found = set()
    for (a, name_a), (b, name_b) in combinations(sorted(accounts), 2):
        if key(name_a) and key(name_b) and abs(len(key(name_a)) - len(key(name_b))) <= 2:
            if (edits := distance(key(name_a), key(name_b))) <= 2:
                found.add((a, b, name_a, name_b, edits))
    return found


def test_no_pair_within_two_edits_is_missed(spark):
    draw = random.Random(5)
    letters = "abé語 "
    names = ["".join(draw.choices(letters, k=draw.choice([0, 1, 2, 3, 4, 5, 7, 9, 14]))) for _ in range(150)]
    for name in draw.choices(names, k=250):
        name = list(name)
        for _ in range(draw.choice([0, 1, 2, 2, 3])):
            place = draw.randrange(len(name) + 1)
            name[place : place + draw.choice([0, 1])] = draw.choice(["", "a", "b", "x"])
        names.append("".join(name))
    names += ["José María", "josé  MARÍA ", " "]
    accounts = [(i, name) for i, name in zip(draw.sample(range(10_000), len(names)), names)]
    found = duplicate_candidates(spark.createDataFrame(accounts, "customer_id bigint, account_name string")).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == expected(accounts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accounts_of_the_tables(spark, tables, folder):
    rows = spark.read.parquet(f"{tables}/{folder}/customer_accounts.parquet").select("customer_id", "account_name").collect()
    found = duplicate_account_candidates(spark, f"{tables}/{folder}").collect()
    assert {tuple(row) for row in found} == expected([tuple(row) for row in rows])


def test_marks_of_names_are_shuffled_and_not_broadcast(spark):
    keys = spark.range(100).selectExpr("concat('name ', id) as name_key")
    plan = near_keys(keys)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [mark" in plan and "Broadcast" not in plan, plan
