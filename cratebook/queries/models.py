"""Jobs that train and apply machine learning models on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.models import predictions, sound, suggestions
from cratebook.sources.tables import read_catalog


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar tracks for each track based on audio features."""
    return sound.similar_tracks(read_catalog(spark, data_dir))


def sound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight clusters based on audio features."""
    return sound.sound_clusters(read_catalog(spark, data_dir))


def sound_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each track's audio features into two dimensions."""
    return sound.sound_map(read_catalog(spark, data_dir))


def predict_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict play counts for newer tracks and tracks with a missing count."""
    return predictions.predict_streams(read_catalog(spark, data_dir))


def predict_charting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each newer track's probability of charting."""
    return predictions.predict_charting(read_catalog(spark, data_dir))


def predict_missing_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's musical mode, imputing missing values from audio features."""
    return predictions.predict_missing_mode(read_catalog(spark, data_dir))


def suggest_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new collaborators for each artist."""
    return suggestions.suggest_collaborators(read_catalog(spark, data_dir))
