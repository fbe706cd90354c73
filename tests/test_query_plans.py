"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from playcounts.plans import counting, genres, intake, listeners, tracks


@pytest.fixture
def plan_of(spark, samples):
    def get_physical_plan(plan):
        result_df = plan(spark, str(samples / "sf0.001"))
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


def test_counting_reads_two_columns_and_shuffles_only_partial_counts(plan_of):
    plan = plan_of(counting.minute_genre_counts)
    assert "ReadSchema: struct<genre:string,timestamp:string>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_decoding_parses_json_once_without_shuffle(plan_of):
    plan = plan_of(intake.decode_play_messages)
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "plan",
    [
        tracks.top_tracks_per_genre,
        tracks.daily_track_chart,
        tracks.weekly_trending_tracks,
    ],
)
def test_charts_apply_window_group_limit_before_shuffle(plan_of, plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(plan))


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (listeners.listening_sessions, 1),
        (listeners.excessive_play_listeners, 1),
        (genres.hourly_genre_pivot, 1),
        (listeners.listener_profiles, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, plan, shuffles):
    physical_plan = plan_of(plan)
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    "plan", [tracks.track_skip_rates, listeners.listening_sessions]
)
def test_parallelism_scales_with_input_size(rows_per_task, plan):
    assert rows_per_task(plan) < 2_500


def test_burst_counting_bounds_task_size_under_listener_skew(
    rows_per_task, as_if_large
):
    assert rows_per_task(listeners.excessive_play_listeners) < 15_000


def test_distinct_counting_bounds_task_size(rows_per_task):
    assert rows_per_task(intake.play_field_profile) < 2_500
