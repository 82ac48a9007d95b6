"""Mix sources to target weights with the weighted sampling of Efraimidis and Spirakis (2006).

Each source is repeated for as many full epochs as its target allows. To fill the remainder, each
document gets a sampling key, an exponential variate divided by its quality weight, and documents
are selected in key order until the target is met. Sizes are word counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import WORD_PATTERN, find_all, let, text_or_empty
from cratebook.llm.frames import select_with_row_struct
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordering import accumulate_counts, number_rows
from cratebook.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, capped at ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def lexical_diversity(words: Column) -> Column:
    """Compute Herdan's C, a quality weight up to 1 that penalises repetition but hardly length."""
    return F.try_divide(
        F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        position = F.array_position(
            F.lit(list(by_source)).cast("array<string>"), F.col("source")
        )
        weight = F.get(F.lit([0.0, *by_source.values()]), position.cast("int"))
        return sources.withColumn(
            "weight", F.coalesce(weight, F.lit(float(weights.get(None, 0))))
        )
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "place", start=0)
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``source_size`` and ``target`` of each ``source`` from ``source, size`` rows.

    The budget is allocated by weight. Any excess over a source's ``max_epochs`` cap is reallocated
    to the others until none exceeds its cap. Only global sums are collected to the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_assign_source_weights(totals, config.weights))
    size = F.col("source_size")
    weight = F.col("weight")
    max_size = size * config.max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        new_scale = (
            (config.budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_scale <= scale:
            target = F.least(weight * scale, max_size.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        scale = new_scale


def _row_key_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Return the row key columns, ``size`` and sampling ``key`` of each document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12)
    exponential = -F.log((bits + 0.5) / 2**52)

    def compute_size_and_key(words: Column) -> Column:
        weight = F.nanvl(
            lexical_diversity(words) if quality is None else quality, F.lit(0.0)
        )
        key = F.when(weight > 0, exponential / weight).otherwise(float("inf"))
        return F.struct(F.size(words).cast("long").alias("size"), key.alias("key"))

    row_keys = (column.alias(name) for name, column in _row_key_columns().items())
    size_and_key = let(
        find_all(text_or_empty(), WORD_PATTERN), compute_size_and_key
    ).alias("drawn")
    return docs.select(*row_keys, size_and_key).select(*_row_key_columns(), "drawn.*")


def _build_sampling_plan(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    """Return one row per distinct row key, with its ``n_rows`` and the ``copies`` of each row."""
    with scratch_scope(docs.sparkSession) as persist_result:
        keyed_docs = materialize(
            _assign_sampling_keys(docs, config, quality)
            .groupBy(*_row_key_columns(), "size")
            .agg(F.min("key").alias("key"), F.count("*").alias("n_rows"))
            .withColumn("n_equal", F.col("size") * F.col("n_rows"))
        )
        targets = compute_source_targets(
            keyed_docs.select("source", F.col("n_equal").alias("size")), config
        )
        with_sort_key = keyed_docs.withColumn(
            "order", F.struct("key", "doc_id", "text_hash")
        )
        running_totals = lookup_join(
            accumulate_counts(with_sort_key, ["source"], "order"), targets, "source"
        )

        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.col("target") - epochs * F.col("source_size")
        midpoint = F.col("n_at_or_below") - F.col("n_equal") / 2
        extra_copy = (midpoint < remainder).cast("long")
        copies = F.when(F.col("size") > 0, epochs + extra_copy).otherwise(0)
        output_columns = *_row_key_columns(), "n_rows", "size", "source_size", "target"
        return persist_result(
            running_totals.select(*output_columns, copies.alias("copies"))
        )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target`` and ``copies`` for each input row.

    ``quality`` is each document's weight, by default its ``lexical_diversity``; documents without a
    positive weight are sampled last. Documents are never split, so a source misses its target by at
    most half a document. Sampling keys are hash-based, so reruns are deterministic. Running totals
    use range partitioning, so a large source is distributed across many tasks.

    Null sources form a single group. Documents without words get no copies. Duplicate rows (same
    id, source and text) all count towards the size, and are selected or dropped together.
    """
    row_keys = docs.select(
        *(column.alias(name) for name, column in _row_key_columns().items())
    )
    return lookup_join(
        row_keys, _build_sampling_plan(docs, config, quality), list(_row_key_columns())
    ).drop("text_hash", "n_rows")


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Replicate each input row, with all its columns, by its ``copies`` count from ``plan_mix``."""
    plan = (
        _build_sampling_plan(docs, config, quality)
        .filter(F.col("copies") > 0)
        .select(*_row_key_columns(), "copies")
    )
    with_copies = lookup_join(
        select_with_row_struct(docs, **_row_key_columns()),
        plan,
        list(_row_key_columns()),
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )
