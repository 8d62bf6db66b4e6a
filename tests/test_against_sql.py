"""Every query with a SQL statement of its result, checked against DuckDB.

Each query runs on Spark over a table folder and its statement runs in
DuckDB over the same Parquet files; the two row sets must be equal (arrays
compared as sets, floats to twelve significant digits). The ``odd``
folder carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from solestat.operators import accounts_sql, designs_sql, exports_sql, feed_sql, profile_sql, shape_groups_sql, summary_sql, trends_sql
from solestat.plans import accounts, designs, feeds, jobs, profiles, stores, streams, summaries, trends
from tests.oracle import diff, duck_rows

CASES = {
    "customer_summary": (summaries.customer_summary, summary_sql.CUSTOMER_SUMMARY),
    "customer_summary_v1": (summaries.customer_summary_v1, summary_sql.CUSTOMER_SUMMARY_V1),
    "summary_preview": (summaries.summary_preview, summary_sql.SUMMARY_PREVIEW),
    "customer_names": (summaries.customer_names, summary_sql.CUSTOMER_NAMES),
    "purchase_stats": (summaries.purchase_stats, summary_sql.PURCHASE_STATS),
    "best_worst_purchases": (summaries.best_worst_purchases, summary_sql.BEST_WORST_PURCHASES),
    "best_star_purchase": (summaries.best_star_purchase, summary_sql.BEST_STAR_PURCHASE),
    "lowest_star_purchase": (summaries.lowest_star_purchase, summary_sql.LOWEST_STAR_PURCHASE),
    "circle_lover_designs": (summaries.circle_lover_designs, summary_sql.CIRCLE_LOVER_DESIGNS),
    "circle_lover_designs_v1": (summaries.circle_lover_designs_v1, summary_sql.CIRCLE_LOVER_DESIGNS_V1),
    "summary_shoe_rows": (summaries.summary_shoe_rows, summary_sql.SUMMARY_SHOE_ROWS),
    "summary_rules_diff": (summaries.summary_rules_diff, summary_sql.SUMMARY_RULES_DIFF),
    "summary_segments": (summaries.summary_segments, summary_sql.SUMMARY_SEGMENTS),
    "star_purchases": (summaries.star_purchases, summary_sql.STAR_PURCHASES),
    "circle_purchases": (summaries.circle_purchases, summary_sql.CIRCLE_PURCHASES),
    "circle_design_popularity": (summaries.circle_design_popularity, profile_sql.CIRCLE_DESIGN_POPULARITY),
    "purchase_bounds": (profiles.purchase_bounds, profile_sql.PURCHASE_BOUNDS),
    "rating_distribution": (profiles.rating_distribution, profile_sql.RATING_DISTRIBUTION),
    "monthly_purchase_stats": (profiles.monthly_purchase_stats, profile_sql.MONTHLY_PURCHASE_STATS),
    "top_spenders": (profiles.top_spenders, profile_sql.TOP_SPENDERS),
    "name_frequencies": (profiles.name_frequencies, profile_sql.NAME_FREQUENCIES),
    "name_ranking": (profiles.name_ranking, profile_sql.NAME_RANKING),
    "purchases_by_rating": (profiles.purchases_by_rating, profile_sql.PURCHASES_BY_RATING),
    "purchase_repeats": (profiles.purchase_repeats, profile_sql.PURCHASE_REPEATS),
    "distinct_designs": (profiles.distinct_designs, profile_sql.DISTINCT_DESIGNS),
    "feed_quarantine": (feeds.feed_quarantine, feed_sql.FEED_QUARANTINE),
    "feed_accepted": (feeds.feed_accepted, feed_sql.FEED_ACCEPTED),
    "feed_batch_report": (streams.feed_batch_report, feed_sql.FEED_BATCH_REPORT),
    "feed_dedup": (feeds.feed_dedup, feed_sql.FEED_DEDUP),
    "late_feed_age_profile": (feeds.late_feed_age_profile, feed_sql.LATE_FEED_AGE_PROFILE),
    "customer_feed_lateness": (feeds.customer_feed_lateness, feed_sql.CUSTOMER_FEED_LATENESS),
    "unknown_customer_feed_rows": (feeds.unknown_customer_feed_rows, feed_sql.UNKNOWN_CUSTOMER_FEED_ROWS),
    "partial_summary": (feeds.partial_summary, feed_sql.PARTIAL_SUMMARY),
    "merged_partials": (feeds.merged_partials, feed_sql.MERGED_PARTIALS),
    "feed_summary": (feeds.feed_summary, feed_sql.FEED_SUMMARY),
    "incremental_summary": (feeds.incremental_summary, feed_sql.INCREMENTAL_SUMMARY),
    "purchase_conformance": (stores.purchase_conformance, exports_sql.PURCHASE_CONFORMANCE),
    "store_export_dedup": (stores.store_export_dedup, exports_sql.STORE_EXPORT_DEDUP),
    "store_daily_sales": (stores.store_daily_sales, exports_sql.STORE_DAILY_SALES),
    "store_design_mix": (stores.store_design_mix, designs_sql.STORE_DESIGN_MIX),
    "till_export_merge": (stores.till_export_merge, exports_sql.TILL_EXPORT_MERGE),
    "summary_all_sources": (stores.summary_all_sources, exports_sql.SUMMARY_ALL_SOURCES),
    "accounts_without_purchases": (accounts.accounts_without_purchases, accounts_sql.ACCOUNTS_WITHOUT_PURCHASES),
    "usual_name_accuracy": (accounts.usual_name_accuracy, accounts_sql.USUAL_NAME_ACCURACY),
    "niche_label_agreement": (accounts.niche_label_agreement, accounts_sql.NICHE_LABEL_AGREEMENT),
    "monthly_sales_restatement": (trends.monthly_sales_restatement, trends_sql.MONTHLY_SALES_RESTATEMENT),
    "niche_growth": (trends.niche_growth, trends_sql.NICHE_GROWTH),
    "cohort_retention": (trends.cohort_retention, trends_sql.COHORT_RETENTION),
    "feed_repair": (feeds.feed_repair, feed_sql.FEED_REPAIR),
    "unusual_prices": (designs.unusual_prices, shape_groups_sql.UNUSUAL_PRICES),
    "open_ratings": (designs.open_ratings, shape_groups_sql.OPEN_RATINGS),
    "summary_job": (jobs.summary_job, summary_sql.CUSTOMER_SUMMARY),
    "custom_summary_job": (jobs.custom_summary_job, summary_sql.WHOLE_WORD_SUMMARY),
    "summary_grouped_map": (summaries.summary_grouped_map, summary_sql.CUSTOMER_SUMMARY),
    "summary_metrics": (jobs.summary_metrics, summary_sql.SUMMARY_METRICS),
    "design_token_counts": (designs.design_token_counts, designs_sql.DESIGN_TOKEN_COUNTS),
    "shape_effects": (designs.shape_effects, designs_sql.SHAPE_EFFECTS),
    "shape_pairs": (designs.shape_pairs, designs_sql.SHAPE_PAIRS),
    "design_grammar_violations": (designs.design_grammar_violations, designs_sql.DESIGN_GRAMMAR_VIOLATIONS),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name, table_set):
    query, sql = CASES[name]
    folder = os.path.join(tables, table_set)
    got = query(spark, folder).collect()
    want = duck_rows(folder, sql)
    problem = diff(got, want)
    assert not problem, f"{name} on {table_set}:\n{problem}"
