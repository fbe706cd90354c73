"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from playcounts.functions.times import instant_literal
from playcounts.models import (
    forecast,
    lapse,
    recommender,
    scenes,
    segments,
    track_genre,
)
from playcounts.operators import communities
from playcounts.operators.decoding import records_to_plays
from playcounts.plans import learning
from playcounts.plans.learning import CUTOFF
from playcounts.schemas import GENRES
from playcounts.sources.datasets import read_records
from playcounts.storage import scratch
from tests.support import (
    create_df,
    noting_stages,
    record,
    create_records_df,
    count_shuffled_or_written_rows,
    collect_rows,
)


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def past_and_later(spark, data_dir):
    plays_df = records_to_plays(read_records(spark, data_dir))
    is_before_cutoff = F.col("played_at") < instant_literal(CUTOFF)
    return plays_df.filter(is_before_cutoff), plays_df.filter(~is_before_cutoff)


@pytest.fixture
def reported(caplog):
    """Return a helper that gets a model's logged metrics and checks they match column metadata."""
    caplog.set_level("INFO", learning.log.name)

    def get_metrics(result_df):
        (entry,) = (
            entry for entry in caplog.records if entry.name == learning.log.name
        )
        column, metrics = entry.args
        assert result_df.schema[column].metadata == metrics
        return metrics

    return get_metrics


def tracks_by_listener(rows):
    tracks = defaultdict(set)
    for user, track in collect_rows(rows.select("user_id", "track_id").dropna()):
        tracks[user].add(track)
    return tracks


def test_forecast_beats_mean_baseline_without_leakage(
    spark, data_dir, past_and_later, reported
):
    forecast_df = learning.forecast_hourly_genre_plays(spark, data_dir).orderBy(
        "genre", "hour_start"
    )
    predicted, baseline, actual = np.array(
        collect_rows(forecast_df, "forecast", "baseline", "actual")
    ).T
    errors = (abs(predicted - actual).sum(), abs(baseline - actual).sum())
    assert len(predicted) == 168 * len(GENRES) and predicted.min() >= 0
    assert errors[0] <= 0.9 * errors[1]
    assert list(reported(forecast_df).values()) == pytest.approx(errors)

    plays = collect_rows(
        records_to_plays(read_records(spark, data_dir)), "genre", "played_at"
    )
    hourly_counts = Counter(
        (genre, (played_at - CUTOFF) // timedelta(hours=1))
        for genre, played_at in plays
    )
    hours = range(-504, 168)
    count_matrix = np.array(
        [[hourly_counts[genre, hour] for hour in hours] for genre in sorted(GENRES)]
    )
    assert list(actual) == list(count_matrix[:, -168:].ravel())
    assert baseline == pytest.approx(count_matrix[:, :504].mean(axis=1).repeat(168))
    train_only_forecast_df = forecast.forecast_week(past_and_later[0], CUTOFF).orderBy(
        "genre", "hour_start"
    )
    assert np.ravel(collect_rows(train_only_forecast_df, "forecast")) == pytest.approx(
        predicted
    )


def test_churn_model_meets_auc_threshold_without_leakage(
    spark, data_dir, past_and_later, reported
):
    predictions_df = learning.predict_listener_lapse(spark, data_dir).orderBy("user_id")
    risk, churned = np.array(collect_rows(predictions_df, "risk", "lapsed")).T
    auc = (
        np.sign(np.subtract.outer(risk[churned == 1], risk[churned == 0])).mean() / 2
        + 0.5
    )
    assert auc >= 0.72 and 0 <= risk.min() <= risk.max() <= 1
    assert reported(predictions_df) == pytest.approx({"area_under_roc": auc})

    plays = collect_rows(
        records_to_plays(read_records(spark, data_dir)), "user_id", "played_at"
    )
    user_days = [
        (user, (played_at - CUTOFF).days)
        for user, played_at in plays
        if user is not None
    ]
    recent_counts = Counter(user for user, day in user_days if -14 <= day < 0)
    retained_users = {user for user, day in user_days if 0 <= day < 7}
    assert set(collect_rows(predictions_df, "user_id", "recent_plays", "lapsed")) == {
        (user, count, user not in retained_users)
        for user, count in recent_counts.items()
    }
    train_only_predictions_df = lapse.predict_churn(past_and_later[0], CUTOFF).orderBy(
        "user_id"
    )
    assert np.ravel(collect_rows(train_only_predictions_df, "risk")) == pytest.approx(
        risk
    )


def test_predicts_genres_without_label_leakage(spark, data_dir, reported):
    predictions_df = learning.predict_track_genre(spark, data_dir)
    held_out_rows = collect_rows(
        predictions_df.filter("held_out").dropna(), "known_genre", "predicted_genre"
    )
    accuracy = np.mean([label == predicted for label, predicted in held_out_rows])
    assert accuracy >= 0.75
    assert reported(predictions_df) == pytest.approx({"held_out_accuracy": accuracy})

    label_counts = Counter(
        collect_rows(read_records(spark, data_dir), "track_id", "genre")
    )
    for track, label in collect_rows(predictions_df, "track_id", "known_genre"):
        top_genre = max(sorted(GENRES), key=lambda genre: label_counts[track, genre])
        assert label == (top_genre if label_counts[track, top_genre] else None)

    is_held_out = F.col("track_id").endswith("0")
    relabeled_genre = F.when(is_held_out, "blues").otherwise(F.col("genre"))
    records_df = read_records(spark, data_dir).withColumn("genre", relabeled_genre)
    relabeled_predictions_df = track_genre.predict_genres(
        records_df, sorted(GENRES), is_held_out
    )
    predictions = [
        dict(collect_rows(df, "track_id", "predicted_genre"))
        for df in (predictions_df, relabeled_predictions_df)
    ]
    assert predictions[0] == predictions[1] and set(predictions[0].values()) <= set(
        GENRES
    )


def test_recommendations_are_unplayed_and_beat_popularity_baseline(
    spark, data_dir, past_and_later, reported
):
    recommendations_df = learning.recommend_tracks(spark, data_dir)
    played, played_later, recommended = map(
        tracks_by_listener, (*past_and_later, recommendations_df)
    )
    assert recommended.keys() == played.keys()
    assert all(len(recommended[user] - played[user]) == 10 for user in played)

    listener_counts = Counter(track for tracks in played.values() for track in tracks)
    ranked_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline = {
        user: [track for track in ranked_tracks if track not in played[user]][:10]
        for user in played
    }
    hit_rates = [
        np.mean(
            [not played_later[user].isdisjoint(tracks_by_user[user]) for user in played]
        )
        for tracks_by_user in (recommended, baseline)
    ]
    assert hit_rates[0] > hit_rates[1]
    assert list(reported(recommendations_df).values()) == pytest.approx(hit_rates)


def test_recommends_fewer_tracks_only_when_candidates_run_out(spark, as_if_large):
    tracks = [f"t{i:02}" for i in range(13)]
    played = {
        "everything": tracks,
        "nearly": tracks[:11],
        "": tracks[:1],
        None: ["unheard"],
    }
    rows = [record(user=user, track=track) for user in played for track in played[user]]
    recommended = collect_rows(
        recommender.suggest(create_records_df(spark, rows)).personal.orderBy("position")
    )
    assert Counter(user for user, *_ in recommended) == {"nearly": 2, "": 10}
    scores = [score for user, _, _, score in recommended if user == ""]
    assert scores == sorted(scores, reverse=True)


def test_recommendations_match_rankings_without_materializing_all_candidates(
    spark, monkeypatch
):
    rng = random.Random(16)
    rows = [
        record(user=f"u{scene}-{user}", track=f"t{track}")
        for scene, (num_users, num_tracks) in enumerate([(10, 44), (12, 70), (30, 90)])
        for user in range(num_users)
        for track in [
            *rng.sample(range(100 * scene, 100 * scene + num_tracks), 40),
            "hit",
        ]
    ]
    history_df = create_records_df(spark, rows)
    detected_scenes = scenes.find_scenes(history_df)
    monkeypatch.setattr(recommender, "find_scenes", lambda _: detected_scenes)
    with noting_stages(spark) as stages:
        recommendations = recommender.suggest(history_df)
    assert count_shuffled_or_written_rows(stages) < 4 * len(rows)
    monkeypatch.setattr(recommender, "SMALL_SCENE_TIES", 500)
    large_scene_recommendations = recommender.suggest(history_df)

    played = tracks_by_listener(history_df)
    scene_by_user = dict(
        collect_rows(detected_scenes.listeners.table, "user_id", "community")
    )
    listener_counts = Counter(track for user in played for track in played[user])
    scene_counts = Counter(
        (scene_by_user[user], track) for user in played for track in played[user]
    )
    for actual_df, scene_scores in zip(
        recommendations + large_scene_recommendations, (scene_counts, Counter()) * 2
    ):
        expected = []
        for user in played:
            ranking = sorted(
                (
                    -(
                        scene_scores[scene_by_user[user], track]
                        + listener_counts[track] / (len(played) + 1)
                    ),
                    track,
                )
                for track in listener_counts.keys() - played[user]
            )
            expected += [
                (user, rank, track, -neg_score)
                for rank, (neg_score, track) in enumerate(ranking[:10], 1)
            ]
        assert sorted(collect_rows(actual_df)) == sorted(expected)


def test_segments_explain_most_variance_in_genre_shares(spark, data_dir, tmp_path):
    play_counts = Counter(
        collect_rows(read_records(spark, data_dir), "user_id", "genre")
    )
    assignments = collect_rows(
        learning.listener_taste_segments(spark, data_dir, f"{tmp_path}/summary")
    )
    users, totals, segment_ids, distances = map(np.array, zip(*assignments))
    count_matrix = np.array(
        [[play_counts[user, genre] for genre in GENRES] for user in users]
    )
    genre_shares = count_matrix / totals[:, None]
    centroids = np.array(
        [genre_shares[segment_ids == i].mean(axis=0) for i in range(8)]
    )
    assert set(users) == {
        user for user, genre in play_counts if user is not None and genre in GENRES
    }
    assert list(totals) == list(count_matrix.sum(axis=1))
    assert distances == pytest.approx(
        np.linalg.norm(genre_shares - centroids[segment_ids], axis=1)
    )
    assert (distances**2).sum() <= 0.4 * (
        (genre_shares - genre_shares.mean(axis=0)) ** 2
    ).sum()
    segment_sizes = collect_rows(
        spark.read.parquet(f"{tmp_path}/summary"), "segment", "listeners"
    )
    assert dict(segment_sizes) == Counter(segment_ids)


def test_identical_genre_shares_get_same_segment(spark):
    plays = [
        ("a", "pop"),
        ("b", "pop"),
        ("b", "pop"),
        ("b", "Pop"),
        ("c", "rock"),
        ("d", None),
    ]
    records_df = create_records_df(
        spark, [record(user=user, genre=genre) for user, genre in plays]
    )
    segmentation = segments.segment_listeners(records_df, ["pop", "rock"])
    assignments = dict(collect_rows(segmentation.listeners, "user_id", "segment"))
    assert (
        assignments.keys() == {"a", "b", "c"}
        and assignments["a"] == assignments["b"] != assignments["c"]
    )
    assert sorted(collect_rows(segmentation.segments, "listeners", "mean_mix.pop")) == [
        (1, 0),
        (2, 1),
    ]


def test_empty_segment_gets_point_farthest_from_centroid(spark):
    assignments_df = create_df(
        spark, [([0.0], 0), ([0.1], 0), ([1.0], 0)], "mix ARRAY<DOUBLE>, segment INT"
    )
    filled_df, _ = segments.fill_empty_segments(assignments_df, count=2, width=1)
    assert collect_rows(filled_df) == [([0.0], 0), ([0.1], 0), ([1.0], 1)]


def test_detects_planted_communities_despite_hit_track_and_shared_account(
    spark, tmp_path, reported
):
    rng = random.Random(13)
    tracks_by_scene = {scene: [f"{scene}{i}" for i in range(12)] for scene in "abcd"}
    played = {
        f"{scene}{i}": [*rng.sample(tracks, 8), "hit", None]
        for scene, tracks in tracks_by_scene.items()
        for i in range(25)
    }
    played["shared"] = played[None] = [
        track for tracks in tracks_by_scene.values() for track in tracks
    ]
    rows = [record(user=user, track=track) for user in played for track in played[user]]
    create_records_df(spark, rows).write.parquet(f"{tmp_path}/plays.parquet")
    members_df = learning.discover_listening_scenes(spark, str(tmp_path))

    planted_df = members_df.filter(~F.col("member_id").isin("hit", "shared"))
    pairs = {
        (member_id[0], scene)
        for member_id, scene in collect_rows(planted_df, "member_id", "scene_id")
    }
    assert len(pairs) == len({scene for _, scene in pairs}) == 4
    assert members_df.count() == 101 + 49
    assert reported(members_df)["modularity"] > 0.6


def test_community_detection_runs_to_convergence_and_cleans_up_scratch_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    modularity_history = []
    original_choose = communities._choose

    def choose_and_record_modularity(*args, **kwargs):
        labels, modularity = original_choose(*args, **kwargs)
        modularity_history.append(modularity)
        return labels, modularity

    monkeypatch.setattr(communities, "_choose", choose_and_record_modularity)
    rng = random.Random(14)
    noisy_edges = [
        (user, (user + round(rng.gauss(0, 25))) % 300) for user in [*range(300)] * 10
    ]
    rows = [record(user=f"u{user}", track=f"t{track}") for user, track in noisy_edges]
    detected_scenes = scenes.find_scenes(create_records_df(spark, rows))
    assert len(list(tmp_path.iterdir())) == 3
    members_df = scenes.list_members(detected_scenes)

    *_, accepted_modularity, rejected_modularity = modularity_by_iteration = (
        modularity_history[::2]
    )
    assert scenes.modularity(members_df) == pytest.approx(accepted_modularity)
    assert accepted_modularity > modularity_by_iteration[4] + 0.001
    assert rejected_modularity <= accepted_modularity + 1e-8
