"""Every query with reference SQL agrees with DuckDB over the same tables."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from watchtrail.plans import cleanup, exports, history, jobs, networks, panels, remarks, reviews, snapshots, spells
from watchtrail.streaming import refresh

CASES = [
    (snapshots.build_snapshot, snapshots.BUILD_SNAPSHOT_SQL),
    (history.update_history, history.UPDATE_HISTORY_SQL),
    (panels.build_panel, panels.BUILD_PANEL_SQL),
    (jobs.monthly_refresh, jobs.MONTHLY_REFRESH_SQL),
    (spells.listing_spells, spells.LISTING_SPELLS_SQL),
    (spells.observed_panel, spells.OBSERVED_PANEL_SQL),
    (spells.observed_panel_by_list, spells.OBSERVED_PANEL_BY_LIST_SQL),
    (spells.relisted_pairs, spells.RELISTED_PAIRS_SQL),
    (spells.spell_durations, spells.SPELL_DURATIONS_SQL),
    (panels.listing_records, panels.LISTING_RECORDS_SQL),
    (panels.calendar_panel, panels.CALENDAR_PANEL_SQL),
    (panels.panel_by_list, panels.PANEL_BY_LIST_SQL),
    (panels.panel_by_program, panels.PANEL_BY_PROGRAM_SQL),
    (panels.quarterly_panel, panels.QUARTERLY_PANEL_SQL),
    (panels.country_series, panels.COUNTRY_SERIES_SQL),
    (panels.panel_countries, panels.PANEL_COUNTRIES_SQL),
    (panels.top_countries_by_levels, panels.TOP_COUNTRIES_BY_LEVELS_SQL),
    (panels.removed_listings, panels.REMOVED_LISTINGS_SQL),
    (panels.country_recode_map, panels.COUNTRY_RECODE_MAP_SQL),
    (history.pair_add_dates, history.PAIR_ADD_DATES_SQL),
    (history.pair_last_seen, history.PAIR_LAST_SEEN_SQL),
    (history.active_entities_at, history.ACTIVE_ENTITIES_AT_SQL),
    (history.history_growth, history.HISTORY_GROWTH_SQL),
    (history.history_checks, history.HISTORY_CHECKS_SQL),
    (history.refresh_diff, history.REFRESH_DIFF_SQL),
    (jobs.panel_restatements, jobs.PANEL_RESTATEMENTS_SQL),
    (jobs.snapshot_archive, jobs.SNAPSHOT_ARCHIVE_SQL),
    (exports.feed_csv_roundtrip, exports.FEED_CSV_ROUNDTRIP_SQL),
    (exports.history_csv_roundtrip, exports.HISTORY_CSV_ROUNDTRIP_SQL),
    (exports.panel_csv_roundtrip, exports.PANEL_CSV_ROUNDTRIP_SQL),
    (refresh.delivery_audit, refresh.DELIVERY_AUDIT_SQL),
    (snapshots.feed_profile, snapshots.FEED_PROFILE_SQL),
    (snapshots.orphan_feed_rows, snapshots.ORPHAN_FEED_ROWS_SQL),
    (snapshots.history_dropouts, snapshots.HISTORY_DROPOUTS_SQL),
    (snapshots.current_entities, snapshots.CURRENT_ENTITIES_SQL),
    (snapshots.entity_timeline, snapshots.ENTITY_TIMELINE_SQL),
    (snapshots.country_members, snapshots.COUNTRY_MEMBERS_SQL),
    (snapshots.alias_changes, snapshots.ALIAS_CHANGES_SQL),
    (snapshots.country_moves, snapshots.COUNTRY_MOVES_SQL),
    (snapshots.list_moves, snapshots.LIST_MOVES_SQL),
    (snapshots.run_changes, snapshots.RUN_CHANGES_SQL),
    (snapshots.snapshot_fanout, snapshots.SNAPSHOT_FANOUT_SQL),
    (snapshots.program_changes, snapshots.PROGRAM_CHANGES_SQL),
    (reviews.short_files, reviews.SHORT_FILES_SQL),
    (reviews.snapshot_diff, reviews.SNAPSHOT_DIFF_SQL),
    (spells.listing_survival, spells.LISTING_SURVIVAL_SQL),
    (networks.entity_networks, networks.ENTITY_NETWORKS_SQL),
    (cleanup.store_cleanup, cleanup.STORE_CLEANUP_SQL),
    (remarks.remark_facts, remarks.REMARK_FACTS_SQL),
]

@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small, fn, sql):
    assert_same(fn(spark, small), small, sql)


ODD = [c for c in CASES if c[0] is not panels.country_series]


@pytest.mark.parametrize("fn,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_sql_odd(spark, fn, sql):
    folder = data_dir("odd")
    assert_same(fn(spark, folder), folder, sql)


def test_snapshot_diff_across_blocks_of_runs(spark, small, monkeypatch):
    monkeypatch.setattr(reviews, "RUNS_IN_MASK", 5)
    assert_same(reviews.snapshot_diff(spark, small), small, reviews.SNAPSHOT_DIFF_SQL)


def test_run_reviews_read_feeds_once_and_hash(spark, small):
    plan = reviews.snapshot_diff(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan.split("Subquery")[0]
    plan = snapshots.run_changes(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2") == 4
