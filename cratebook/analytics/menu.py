"""Registries, keyed by name, of analyses that require only a catalog or only raw track rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cratebook.analytics import artists, estimates, identity, quality, tracks
from cratebook.graph import communities, cores, influence, pairs, reach, triangles
from cratebook.models import predictions, sound, suggestions
from cratebook.operators import integrity, views


def _index_by_name(
    *jobs: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {job.__name__: job for job in jobs}


CATALOG_ANALYSES = _index_by_name(
    views.track_sheet,
    integrity.check_relationships,
    artists.artist_scorecard,
    artists.top_tracks_per_artist,
    artists.top_artists_per_year,
    artists.artist_year_history,
    artists.split_credit_streams,
    artists.artist_sound_profile,
    artists.artist_concentration,
    tracks.track_ranking,
    tracks.sound_by_year,
    tracks.key_mode_summary,
    tracks.team_size_summary,
    tracks.platform_overlap,
    tracks.measure_correlations,
    estimates.approx_collaborators,
    estimates.approx_metric_quantiles,
    pairs.collaboration_pairs,
    reach.collaboration_components,
    reach.collaboration_distance,
    influence.artist_influence,
    cores.collaboration_core,
    triangles.collaboration_triangles,
    communities.collaboration_communities,
    suggestions.suggest_collaborators,
    sound.similar_tracks,
    sound.sound_clusters,
    sound.sound_map,
    predictions.predict_streams,
    predictions.predict_charting,
    predictions.predict_missing_mode,
)

ROW_ANALYSES = _index_by_name(
    quality.raw_field_profile,
    quality.stale_overwrites,
    identity.title_collisions,
    identity.artist_spellings,
    identity.split_shared_titles,
    estimates.approx_frequent_artists,
    estimates.approx_catalog_growth,
)
