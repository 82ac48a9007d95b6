"""Queries that run the operators with production settings on a directory's ``documents`` table.

Where DuckDB can compute some of a query's columns, the equivalent SQL is defined next to the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.llm import (
    boilerplate,
    licenses,
    mixing,
    packing,
    quality,
    sanitise,
    simhash,
    spotsigs,
)
from cratebook.llm.language_model.fit import fit_model
from cratebook.llm.language_model.score import score_documents
from cratebook.llm.personal_data import PII_TYPES
from cratebook.llm.tokens import StemEncoder, read_tokenizer
from cratebook.sources.tables import read_table

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


WITHOUT_BOILERPLATE_SQL = rf"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM documents),
split AS (SELECT row_no, source, string_split(text, chr(10)) AS lines FROM numbered),
lines AS (
    SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
),
judged AS (
    SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS trimmed,
        trimmed <> '' AND count(DISTINCT [source]) OVER (PARTITION BY trimmed)
            >= {boilerplate.MIN_SITES} AS removed
    FROM lines
),
cleaned AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
    FROM judged GROUP BY row_no
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM numbered LEFT JOIN cleaned USING (row_no)
"""


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and count the lines removed from each document."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, count_as="n_removed")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts, redacted spans and sanitised text."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    type_names = [pii_type.name for pii_type in PII_TYPES]
    return sanitise.sanitise_documents(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in type_names
        ),
        F.sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return packing.pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_ID, encoder=StemEncoder
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each packed segment's sequence and offset, with a checksum of its token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    segments_df = pack_for_training(read_documents(spark, sf_dir))
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each license text or notice found in the documents, with its coverage and spans."""
    matches_df = licenses.scan_licenses(read_documents(spark, sf_dir))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return matches_df.withColumn("spans", F.array_join(spans, ","))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a language model with a seventh of the documents held out, then score every document."""
    docs = read_documents(spark, sf_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def spot_signature_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class by spot signature (SpotSigs) similarity."""
    return spotsigs.near_duplicate_classes(read_documents(spark, sf_dir))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, sf_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(whole, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT row_no, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY row_no ORDER BY place)
),
twins AS (
    SELECT row_no, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1
),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, place + unnest([0, 1, 2]) AS place FROM twins) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (row_no)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and failed rules, and whether it is too short or repetitive."""
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPEATED_WORDS.name])
    return quality.evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = mixing.plan_mix(read_documents(spark, sf_dir), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
