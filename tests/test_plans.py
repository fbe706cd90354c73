"""Compare every named job and report against its reference SQL."""

import pytest

from playcounts.plans import (
    counting,
    genres,
    intake,
    learning,
    listeners,
    live,
    tracks,
    upkeep,
)
from playcounts.plans.catalog import discover_plans
from playcounts.schemas import GENRES
from playcounts.storage.scratch import materialize
from tests.support import assert_same_table, run_duckdb_sql

SQL_BY_PLAN = {
    counting.stream_genre_counts: counting.TOPIC_MINUTE_COUNTS_SQL,
    counting.stream_batch_log: counting.BATCH_LOG_SQL,
    counting.stream_restart_after_stop: counting.SUMMED_LEDGER_SQL,
    counting.timed_publish_and_count: counting.ARCHIVE_MINUTE_COUNTS_SQL,
    counting.topic_to_top_genres: counting.TOPIC_TOP_GENRES_SQL,
    counting.analyze_streamed_results: counting.STREAMED_RESULTS_TOP_GENRES_SQL,
    counting.backfill_topic_counts: counting.COUNTS_BY_DAY_SQL,
    counting.minute_genre_counts: counting.ARCHIVE_MINUTE_COUNTS_SQL,
    counting.partial_counts_by_batch: counting.COUNTS_BY_BATCH_SQL,
    intake.decode_play_messages: intake.DECODED_PLAYS_SQL,
    intake.quarantine_bad_messages: intake.REJECTED_MESSAGES_SQL,
    intake.strict_timestamp_audit: intake.TIMESTAMP_VERDICTS_SQL,
    intake.correct_play_clocks: intake.CORRECTED_PLAYS_SQL,
    intake.merge_new_plays: intake.PLAY_HISTORY_SQL,
    intake.message_accounting: intake.MESSAGE_ACCOUNTS_SQL,
    intake.topic_offset_gaps: intake.OFFSET_GAPS_SQL,
    intake.topic_archive_coverage: intake.ARCHIVE_COVERAGE_SQL,
    intake.lateness_allowance_report: intake.LATENESS_LOSSES_SQL,
    intake.play_field_profile: intake.FIELD_PROFILE_SQL,
    intake.genre_label_audit: intake.GENRE_LABELS_SQL,
    intake.fill_missing_genres: intake.FILLED_GENRES_SQL,
    upkeep.analyze_top_genres: upkeep.RESULTS_TOP_GENRES_SQL,
    upkeep.import_result_csv: upkeep.IMPORTED_RESULTS_SQL,
    upkeep.result_file_audit: upkeep.RESULT_FILE_AUDIT_SQL,
    upkeep.export_counts_csv: upkeep.EXPORTED_COUNTS_SQL,
    upkeep.merge_partial_counts: upkeep.COMPACTED_LEDGER_SQL,
    upkeep.repair_replayed_batches: upkeep.REPAIRED_LEDGER_SQL,
    upkeep.downsample_old_counts: upkeep.DOWNSAMPLED_COUNTS_SQL,
    upkeep.upsert_minute_counts: upkeep.UPSERTED_MINUTES_SQL,
    genres.genre_totals: genres.GENRE_TOTALS_SQL,
    genres.genre_time_rollup: genres.GENRE_TIME_ROLLUP_SQL,
    genres.daily_genre_chart: genres.DAILY_GENRE_CHART_SQL,
    genres.leading_genre_runs: genres.LEADING_GENRE_RUNS_SQL,
    genres.genre_peak_load: genres.GENRE_PEAK_LOAD_SQL,
    genres.genre_minute_series: genres.GENRE_MINUTE_SERIES_SQL,
    genres.hourly_genre_pivot: genres.HOURLY_GENRE_PIVOT_SQL,
    genres.genre_spike_minutes: genres.GENRE_SPIKES_SQL,
    genres.local_hour_genre_counts: genres.LOCAL_HOUR_COUNTS_SQL,
    genres.weekday_hour_profile: genres.WEEKDAY_HOUR_PROFILE_SQL,
    genres.genre_audience_overlap: genres.AUDIENCE_OVERLAP_SQL,
    genres.genre_transitions: genres.GENRE_TRANSITIONS_SQL,
    tracks.top_tracks_per_genre: tracks.TOP_TRACKS_PER_GENRE_SQL,
    tracks.daily_track_chart: tracks.DAILY_TRACK_CHART_SQL,
    tracks.weekly_trending_tracks: tracks.TRENDING_TRACKS_SQL,
    tracks.similar_tracks: tracks.SIMILAR_TRACKS_SQL,
    tracks.track_flow_rank: tracks.TRACK_FLOW_RANK_SQL,
    tracks.track_sequence_groups: tracks.SEQUENCE_GROUPS_SQL,
    tracks.track_skip_rates: tracks.SKIP_RATES_SQL,
    listeners.listener_profiles: listeners.LISTENER_PROFILES_SQL,
    listeners.active_listeners: listeners.ACTIVE_LISTENERS_SQL,
    listeners.listener_retention: listeners.LISTENER_RETENTION_SQL,
    listeners.listening_sessions: listeners.LISTENING_SESSIONS_SQL,
    listeners.excessive_play_listeners: listeners.PLAY_BURSTS_SQL,
    listeners.approx_similar_listeners: listeners.SIMILAR_LISTENERS_SQL,
    live.stream_final_minute_counts: live.CLOSED_MINUTES_SQL,
    live.stream_upsert_minute_counts: live.CURRENT_MINUTES_SQL,
    live.stream_sliding_genre_counts: live.SLIDING_COUNTS_SQL,
    live.stream_dedupe_retries: live.DEDUPED_COUNTS_SQL,
    live.stream_live_genre_ranking: live.LIVE_RANKING_SQL,
    live.stream_hourly_top_tracks: live.HOURLY_TOP_TRACKS_SQL,
    live.stream_genre_surge_alerts: live.SURGE_ALERTS_SQL,
    live.stream_listening_sessions: live.LIVE_SESSIONS_SQL,
}

PLANS_WITHOUT_SQL = [
    plan for plan in discover_plans().values() if plan not in SQL_BY_PLAN
]

PLANS_WITH_LARGE_DATA_PATH = [
    intake.fill_missing_genres,
    genres.genre_transitions,
    listeners.listening_sessions,
    listeners.excessive_play_listeners,
    tracks.track_sequence_groups,
    tracks.track_skip_rates,
]

# Physical operators that indicate an all-pairs join or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(result_df, written_plans):
    physical_plans = "".join(
        [*written_plans, result_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plans
    ]


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_result_matches_reference_sql(spark, awkward_dir, written_plans, plan):
    result_df = plan(spark, awkward_dir)
    assert_same_table(
        result_df.toArrow(), run_duckdb_sql(SQL_BY_PLAN[plan], awkward_dir)
    )
    assert_scalable(result_df, written_plans)


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_plan_without_sql_avoids_unscalable_operators(
    spark, awkward_dir, written_plans, plan
):
    result_df = plan(spark, awkward_dir)
    assert result_df.toArrow().num_rows > 0
    assert_scalable(result_df, written_plans)


def test_detects_cross_join_in_materialized_step(spark, written_plans):
    result_df = materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    with pytest.raises(AssertionError):
        assert_scalable(result_df, written_plans)


@pytest.mark.parametrize("plan", PLANS_WITH_LARGE_DATA_PATH)
def test_large_data_path_matches_reference_sql(spark, awkward_dir, as_if_large, plan):
    assert_same_table(
        plan(spark, awkward_dir).toArrow(),
        run_duckdb_sql(SQL_BY_PLAN[plan], awkward_dir),
    )


def test_batch_log_warns_when_no_messages_arrive(spark, empty_dir, caplog):
    counting.stream_batch_log(spark, empty_dir)
    assert "No messages came" in caplog.text


@pytest.mark.parametrize("plan", discover_plans().values())
def test_handles_empty_datasets(spark, empty_dir, plan):
    result = plan(spark, empty_dir).toArrow()
    if plan in SQL_BY_PLAN:
        assert_same_table(result, run_duckdb_sql(SQL_BY_PLAN[plan], empty_dir))
    elif plan is learning.forecast_hourly_genre_plays:
        assert result["forecast"].to_pylist() == [0] * 168 * len(GENRES)
    else:
        assert result.num_rows == 0
