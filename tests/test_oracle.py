"""Queries compared with their expected-result SQL in DuckDB, on a scale factor and the odd tables."""

import pytest

from alfalake.plans import events, gold, health, silver
from sql_results import assert_same, run_sql

CASES = [
    (silver.municipality_indicators, silver.MUNICIPALITY_INDICATORS_SQL),
    (silver.state_indicators, silver.STATE_INDICATORS_SQL),
    (silver.municipality_targets, silver.MUNICIPALITY_TARGETS_SQL),
    (silver.state_targets, silver.STATE_TARGETS_SQL),
    (silver.national_targets, silver.NATIONAL_TARGETS_SQL),
    (silver.municipality_consolidated, silver.MUNICIPALITY_CONSOLIDATED_SQL),
    (silver.state_consolidated, silver.STATE_CONSOLIDATED_SQL),
    (silver.state_join_with_suffixes, silver.STATE_JOIN_WITH_SUFFIXES_SQL),
    (gold.gold_municipality_scorecard, gold.MUNICIPALITY_SCORECARD_SQL),
    (gold.gold_state_ranking, gold.STATE_RANKING_SQL),
    (gold.gold_target_vs_actual, gold.TARGET_VS_ACTUAL_SQL),
    (gold.gold_state_evolution, gold.STATE_EVOLUTION_SQL),
    (gold.gold_national_panel, gold.NATIONAL_PANEL_SQL),
    (events.q_event_hourly_counts, events.EVENT_HOURLY_COUNTS_SQL),
    (events.q_event_municipality_activity, events.EVENT_MUNICIPALITY_ACTIVITY_SQL),
    (events.q_top_event_municipalities, events.TOP_EVENT_MUNICIPALITIES_SQL),
    (events.q_event_latest_rate, events.EVENT_LATEST_RATE_SQL),
    (health.q_layer_health, health.LAYER_HEALTH_SQL),
    (health.q_table_freshness, health.TABLE_FRESHNESS_SQL),
    (health.q_stream_backlog, health.STREAM_BACKLOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), run_sql(d, sql))
