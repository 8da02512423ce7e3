"""Every job whose result SQL can state gives exactly that result."""

import pytest

from eventlens.plans import (
    fleet,
    fleet_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    network,
    network_sql,
    reconciliation,
    reconciliation_sql,
    refresh,
    refresh_sql,
    revenue,
    revenue_sql,
    timeliness,
    timeliness_sql,
    words,
    words_sql,
)
from eventlens.session import concurrently
from eventlens.streaming import replay, replay_sql
from tests.tables import assert_matches_sql

EXPECTED_SQL = {
    ingest.fare_feed_ingest: ingest_sql.VALID_FARES,
    ingest.ride_feed_ingest: ingest_sql.VALID_RIDES,
    ingest.feed_quarantine: ingest_sql.INVALID_LINES,
    ingest.feed_strict_load: ingest_sql.FILE_VALIDATION_RESULTS,
    refresh.fare_table_merge: refresh_sql.MERGED_FARES,
    history.fare_version_history: history_sql.FARE_VERSIONS,
    refresh.revenue_daily_refresh: refresh_sql.REVENUE_CHANGE_LOG,
    reconciliation.ride_start_holdout: reconciliation_sql.FILTERED_STARTS,
    reconciliation.ride_fare_join: reconciliation_sql.FARES_WITH_STARTS,
    reconciliation.matched_fares: reconciliation_sql.MATCHED_FARES,
    reconciliation.unmatched_fares: reconciliation_sql.UNMATCHED_FARES,
    reconciliation.unmatched_rides: reconciliation_sql.UNMATCHED_RIDES,
    reconciliation.pair_once: reconciliation_sql.PAIRING_OUTCOMES,
    reconciliation.route_outcomes: reconciliation_sql.DAILY_OUTCOMES,
    reconciliation.pair_mismatches: reconciliation_sql.PAIR_MISMATCHES,
    reconciliation.orphan_fare_recovery: reconciliation_sql.SUGGESTED_RIDES,
    reconciliation.trip_table: reconciliation_sql.TRIPS,
    timeliness.fare_watermarks: timeliness_sql.FARE_WATERMARKS,
    timeliness.driver_revenue_drop_late: timeliness_sql.REVENUE_WITHOUT_LATE_FARES,
    timeliness.late_fares: timeliness_sql.LATE_FARES,
    timeliness.watermark_delay_tradeoff: timeliness_sql.LOSSES_BY_WATERMARK_DELAY,
    timeliness.feed_repeat_rates: timeliness_sql.FEED_DUPLICATE_RATES,
    timeliness.feed_lag_profile: timeliness_sql.FEED_LAG_PROFILE,
    timeliness.pairing_timeout_tradeoff: timeliness_sql.LOSSES_BY_PAIRING_TIMEOUT,
    timeliness.pairing_backlog: timeliness_sql.PAIRING_BACKLOG,
    words.tokenize_lines: words_sql.WORD_OCCURRENCES,
    words.word_counts: words_sql.WORD_COUNTS,
    words.top_words: words_sql.TOP_WORDS,
    words.top_words_rewindowed: words_sql.TOP_RECENT_COUNTS,
    words.corpus_word_counts: words_sql.CORPUS_WORD_COUNTS,
    words.word_counts_unicode: words_sql.UNICODE_WORD_COUNTS,
    words.top_words_per_sender: words_sql.TOP_WORDS_PER_SENDER,
    words.trending_words: words_sql.TRENDING_WORDS,
    words.word_bursts: words_sql.WORD_BURSTS,
    words.top_phrases: words_sql.TOP_PHRASES,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    revenue.driver_revenue: revenue_sql.DRIVER_REVENUE,
    revenue.top_drivers: revenue_sql.TOP_DRIVERS,
    revenue.top_drivers_rewindowed: revenue_sql.TOP_DRIVERS_REPORT,
    revenue.hourly_top_tips: revenue_sql.HOURLY_TOP_TIPS,
    revenue.driver_trailing_revenue: revenue_sql.DRIVER_TRAILING_REVENUE,
    revenue.driver_rank_changes: revenue_sql.DRIVER_RANK_CHANGES,
    revenue.leaderboard_streaks: revenue_sql.LEADERBOARD_STREAKS,
    revenue.top_drivers_per_area: revenue_sql.TOP_DRIVERS_PER_AREA,
    revenue.driver_daily_statements: revenue_sql.DRIVER_DAILY_STATEMENTS,
    revenue.revenue_rollup: revenue_sql.REVENUE_ROLLUP,
    fleet.busiest_pickup_cells: fleet_sql.BUSIEST_PICKUP_CELLS,
    fleet.top_routes: fleet_sql.TOP_ROUTES,
    fleet.rides_in_progress: fleet_sql.RIDES_IN_PROGRESS,
    fleet.taxi_utilization: fleet_sql.TAXI_UTILIZATION,
    fleet.overlapping_rides: fleet_sql.OVERLAPPING_RIDES,
    fleet.fare_outliers: fleet_sql.FARE_OUTLIERS,
    network.driver_taxi_fleets: network_sql.DRIVER_FLEETS,
    network.cell_travel_times: network_sql.CELL_TRAVEL_TIMES,
    replay.word_count_job: replay_sql.WORD_COUNT_REPORT,
    replay.top_words_job: words_sql.TOP_RECENT_COUNTS,
    replay.top_drivers_job: replay_sql.FILE_LEADERBOARD_REPORT,
    replay.top_drivers_live_job: replay_sql.LIVE_FILE_LEADERBOARD_REPORT,
    replay.pair_settlement_job: replay_sql.SETTLED_PAIRS,
    replay.leaderboard_audit: replay_sql.LEADERBOARD_AUDIT,
    replay.feed_incremental_load: replay_sql.LOADED_PER_DAY,
    replay.pair_once_stream: replay_sql.LIVE_PAIRING_OUTCOMES,
    replay.ride_fare_join_stream: replay_sql.FARES_WITH_NEARBY_STARTS,
    replay.top_drivers_live_stream: replay_sql.LIVE_LEADERBOARD,
    replay.driver_revenue_upsert_stream: replay_sql.CORRECTED_REVENUE,
    replay.fare_dedup_stream: replay_sql.DEDUPLICATED_FARES,
    replay.open_ride_alerts_stream: replay_sql.OPEN_RIDE_ALERTS,
    replay.driver_shifts_stream: replay_sql.DRIVER_SHIFTS,
    replay.taxi_status_stream: replay_sql.TAXI_STATUS,
    replay.word_totals_stream: replay_sql.WORD_TOTALS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, recorded, awkward, empty, job):
    def compare(folder):
        assert_matches_sql(job(spark, folder), folder, EXPECTED_SQL[job])

    concurrently(spark, compare, [recorded, awkward, empty])
