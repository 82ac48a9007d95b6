"""Test models against brute-force results, simple baselines and held-out data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cratebook.models import suggestions
from cratebook.operators.neighbours import find_nearest_neighbours
from cratebook.queries import models
from cratebook.schema import CHART_COUNTS, OUTLETS, PERCENTAGES, PLAYLIST_COUNTS
from cratebook.sources.tables import read_catalog
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_catalog,
    connect_duckdb,
    create_df,
    collect_rows,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas_by_track(df):
    return df.toArrow().to_pandas().set_index("track_id").sort_index()


def load_attributes(data_dir, features):
    attributes = pd.read_parquet(f"{data_dir}/musical_attributes.parquet").set_index(
        "track_id"
    )
    return attributes.dropna(subset=list(features)).sort_index()


def load_feature_matrix(data_dir, features):
    return load_attributes(data_dir, features)[list(features)].astype(float)


def load_track_features(data_dir):
    sql = """
        SELECT streaming_metrics.*, coalesce(year(release_date) < 2022, false) AS older
        FROM track JOIN streaming_metrics USING (track_id) JOIN musical_attributes USING (track_id)
    """
    return (
        connect_duckdb(data_dir)
        .execute(sql)
        .df()
        .set_index("track_id")
        .sort_index()
        .fillna(0)
    )


def recall_at_k(neighbours, feature_matrix, k, query_ids):
    """Return the fraction of returned neighbours within each query's true k-th nearest distance."""
    vectors = feature_matrix.to_numpy()
    hits = [
        neighbours.distance[[query_id]]
        <= np.partition(np.linalg.norm(vectors - query_vector, axis=1), k)[k] + 1e-9
        for query_id, query_vector in zip(
            query_ids, feature_matrix.loc[query_ids].to_numpy()
        )
    ]
    return np.concatenate(hits).mean()


def test_knn_recall_across_blocks_with_skewed_data_and_outlier(spark):
    uniform_samples = np.random.default_rng(0).integers(0, 100, (60_000, 7))
    feature_matrix = pd.DataFrame(uniform_samples, columns=PERCENTAGES)
    feature_matrix.iloc[40_000:] = 0
    feature_matrix.iloc[-1] = 10**15
    features_df = spark.createDataFrame(feature_matrix.reset_index(names="track_id"))
    neighbours = to_pandas_by_track(
        find_nearest_neighbours(features_df, "track_id", PERCENTAGES, 5)
    )
    assert len(neighbours) == 5 * len(feature_matrix)
    assert (
        recall_at_k(
            neighbours, feature_matrix.astype(float), 5, feature_matrix.index[:300]
        )
        >= 0.9
    )
    assert (neighbours.distance.loc[40_000:59_998] == 0).all()


@pytest.mark.parametrize("count", [1, 3])
def test_knn_returns_all_other_points_when_fewer_than_k(spark, count):
    points_df = create_df(
        spark, "n bigint, x bigint", [(n, n * n) for n in range(count)]
    )
    assert_same_rows(
        collect_rows(find_nearest_neighbours(points_df, "n", ["x"], 5).drop("place")),
        [
            (a, b, abs(a * a - b * b) * 1.0)
            for a in range(count)
            for b in range(count)
            if a != b
        ],
    )


def test_predict_streams_holdout_rmse_is_comparable_to_least_squares(spark, medium_dir):
    tracks = load_track_features(medium_dir)
    predictions = to_pandas_by_track(models.predict_streams(spark, medium_dir))
    labels = np.log(tracks.streams[tracks.streams > 0].astype(float))
    features = np.log1p(tracks[list(OUTLETS)].clip(lower=0).astype(float)).assign(
        intercept=1.0
    )
    train_labels = labels[tracks.older]
    holdout_labels = labels[~tracks.older]
    assert predictions.index.equals(tracks.index.difference(train_labels.index))
    np.testing.assert_allclose(predictions.log_streams.dropna(), holdout_labels)
    baseline = (
        features @ np.linalg.lstsq(features.loc[train_labels.index], train_labels)[0]
    )

    def compute_rmse(predicted):
        return np.sqrt(((predicted - holdout_labels).dropna() ** 2).mean())

    assert compute_rmse(predictions.predicted_log_streams) <= 1.15 * compute_rmse(
        baseline
    )


def test_predict_charting_holdout_auc_is_comparable_to_playlist_baseline(
    spark, medium_dir
):
    tracks = load_track_features(medium_dir).query("not older")
    predictions = to_pandas_by_track(models.predict_charting(spark, medium_dir))
    assert (
        predictions.charted.to_dict()
        == (tracks[list(CHART_COUNTS)] > 0).any(axis=1).to_dict()
    )
    baseline_auc = brute_force.roc_auc(
        predictions.charted, tracks[list(PLAYLIST_COUNTS)].sum(axis=1)
    )
    assert (
        brute_force.roc_auc(predictions.charted, predictions.probability)
        >= baseline_auc - 0.03
    )


def partners_in(catalog):
    artist_ids = [row[0] for row in collect_rows(catalog.artist)]
    return brute_force.build_collaboration_graph(
        artist_ids, collect_rows(catalog.artist_track)
    )


def test_suggestions_outperform_popularity_baseline_on_holdout_collaborations(
    spark, medium_dir
):
    catalog = read_catalog(spark, medium_dir)
    train_tracks_df = catalog.track.where(F.year("release_date") < 2024)
    train_links_df = catalog.artist_track.join(train_tracks_df, "track_id").select(
        "artist_id", "track_id"
    )
    train_catalog = replace(catalog, track=train_tracks_df, artist_track=train_links_df)
    train_graph = partners_in(train_catalog)
    full_graph = partners_in(catalog)
    suggested_pairs = [
        (row[0], row[2])
        for row in collect_rows(suggestions.suggest_collaborators(train_catalog))
    ]
    assert not any(a == b or b in train_graph[a] for a, b in suggested_pairs)

    artists_by_degree = sorted(
        train_graph, key=lambda artist: -len(train_graph[artist])
    )
    baseline = {
        a: [b for b in artists_by_degree if b != a and b not in train_graph[a]][:5]
        for a in train_graph
    }
    baseline_hits = sum(b in full_graph[a] for a in train_graph for b in baseline[a])
    assert sum(b in full_graph[a] for a, b in suggested_pairs) > baseline_hits


def test_candidate_outside_every_top_ten_can_rank_first(spark):
    """Each hub's two lowest-degree neighbours later collaborate, not its twelve higher-degree ones."""
    earlier_lineups, later_lineups = [], []
    for hub in range(0, 1200, 100):
        earlier_lineups += [(hub, hub + n) for n in range(1, 15)]
        earlier_lineups += [(hub + n, hub + 20 + n, hub + 40 + n) for n in range(1, 13)]
        later_lineups += [(hub + 13, hub + 14)] if hub else []
    catalog = create_catalog(
        spark,
        artist=[
            (n, str(n))
            for n in {artist for lineup in earlier_lineups for artist in lineup}
        ],
        track=[
            (n, "t", 2, date(2020 + (n >= len(earlier_lineups)), 1, 1))
            for n in range(len(earlier_lineups + later_lineups))
        ],
        artist_track=[
            (artist, n)
            for n, lineup in enumerate(earlier_lineups + later_lineups)
            for artist in lineup
        ],
    )
    top_suggestion_df = suggestions.suggest_collaborators(catalog, top=1).where(
        "artist_id = 13"
    )
    assert top_suggestion_df.first().suggested_artist_id == 14


@pytest.mark.parametrize(
    "query",
    [
        models.similar_tracks,
        models.sound_clusters,
        models.sound_map,
        models.predict_streams,
        models.predict_charting,
        models.predict_missing_mode,
        models.suggest_collaborators,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
