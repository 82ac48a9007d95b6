"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and empty
inputs is defined by each stage's operator, and extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.llm.boilerplate import remove_boilerplate
from cratebook.llm.expressions import WORD_PATTERN
from cratebook.llm.mixing import mix_sources
from cratebook.llm.quality import filter_passing_documents
from cratebook.llm.queries import MIX_CONFIG, pack_for_training, read_documents
from cratebook.llm.simhash import drop_near_duplicates
from cratebook.workspace import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_passing_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in its first document.

    Documents left with no words as a result are dropped. ``n_chars`` is recomputed if present.
    """
    removed_col = "_" + max(docs.columns, key=len)
    cleaned = remove_boilerplate(docs, keep_first=True, count_as=removed_col)
    filtered = cleaned.filter(
        (F.col(removed_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(removed_col)
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents using SimHash, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the packed sequence segments with their token ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
