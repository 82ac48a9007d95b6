"""Fit the model: count bigrams, Gibbs-sample seating arrangements and average their predictions."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cratebook.llm.batches import split_into_blocks, split_words
from cratebook.llm.expressions import text_or_empty
from cratebook.llm.frames import frugal
from cratebook.llm.language_model.pairs import (
    NO_CONTEXT,
    ShardDirectory,
    pair_keys,
    word_hashes,
)
from cratebook.llm.language_model.parcels import (
    Arrays,
    Batches,
    ShardSplitter,
    route_to_shards,
    pack,
    summed,
    unpack,
)
from cratebook.llm.language_model.seating import PitmanYorPrior, draw_gamma, mix_hash
from cratebook.operators.joins import empty_dataframe
from cratebook.workspace import materialize, materialize_measured, scratch_scope

_BLOCK_BYTES = 8 << 20
_SEATING_COLUMNS = "word", "context_tables", "parent_customers"
_OPENNESS, _PARENT_WEIGHT, _TABLES, _PARENT_TABLES = range(4)


@dataclass(frozen=True)
class TrainingConfig:
    """Priors, Gibbs burn-in and sample counts, and partitioning settings.

    Words and pairs with a relative frequency above ``1 / max_shared`` are replicated to every task
    (at most ``max_shared`` of each). The rest are stored in shards of about ``shard_tokens`` tokens.
    """

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=10.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.6, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000
    max_shared: int = 1 << 20
    fan_out: int = 128

    def keys(self, ids: np.ndarray, sweep: int, stream: int) -> np.ndarray:
        """Derive a deterministic RNG key per id for the given sweep and random stream."""
        return mix_hash(mix_hash(mix_hash(ids, self.seed), sweep), stream)


@dataclass(frozen=True)
class Model:
    """A fitted language model.

    A document's log10 probability is ``unknown`` per token plus the weights of its known pairs.
    ``shards`` has one row per ``shard``, whose ``parcel`` holds ids, context indices, word indices,
    counts and weights. ``shared`` replicates the ``key, count, weight`` of the most frequent pairs.
    """

    directory: ShardDirectory
    shards: DataFrame
    shared: pa.Table
    n_tokens: int
    n_words: int
    unknown: float


class _Vocabulary(NamedTuple):
    """Per-word ``context_tables`` and ``parent_customers``, initialized with one table per pair.

    These counts can grow only for ``active`` words, which occur in a repeated pair. For ``idle``
    words only the parent table count can change. The ``n_single`` words that occur once are fixed.
    """

    active: DataFrame
    idle: DataFrame
    single: DataFrame
    n_single: int


class _Seating(NamedTuple):
    """Sampler state: active and idle words with their ``parent_tables``, plus the parent totals."""

    words: DataFrame
    customers: int
    tables: int
    n_words: int

    def base_share(self, config: TrainingConfig) -> float:
        """Return the probability the parent restaurant assigns to a word with no table."""
        return config.parent.parent_share(self.tables, self.customers) / (
            self.n_words + 1
        )


def _single_row_table(**values) -> pa.Table:
    return pa.table({name: [value] for name, value in values.items()})


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _build_shard_directory(
    texts_df: DataFrame, config: TrainingConfig
) -> ShardDirectory:
    """Rank the frequent words and choose the number of shards.

    A globally frequent word must be frequent in at least one block, so each block shuffles
    per-word counts only for its locally frequent words.
    """

    def count_frequent_words(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, "text", _BLOCK_BYTES):
            unique_words, codes, _ = split_words(pc.ascii_lower(block["text"]))
            counts = np.bincount(codes)
            is_frequent = counts > len(codes) / config.max_shared
            hashes = np.append(
                word_hashes(unique_words.filter(is_frequent)), NO_CONTEXT
            )
            counts = np.append(counts[is_frequent], counts[~is_frequent].sum())
            yield pa.record_batch({"hash": hashes, "n": counts})

    by_word = texts_df.mapInArrow(
        count_frequent_words, "hash bigint, n bigint"
    ).groupBy("hash")
    counts_df, metrics = materialize_measured(
        by_word.agg(F.sum("n").alias("n")), total=F.sum("n")
    )
    n_tokens = metrics["total"] or 1
    words_df = counts_df.where(F.col("hash") != NO_CONTEXT)
    frequent = words_df.where(F.col("n") > n_tokens / config.max_shared).toArrow()
    ranked = frequent.sort_by([("n", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    return ShardDirectory(
        ranked,
        max(math.ceil(n_tokens / config.shard_tokens), parallelism),
        config.fan_out,
    )


def _group_by_shard(df: DataFrame, directory: ShardDirectory) -> GroupedData:
    return df.repartitionById(directory.n_shards, "shard").groupBy("shard")


def _merge_pair_counts(payloads: pa.ChunkedArray) -> Arrays:
    """Return a shard's sorted ids and each distinct pair's context index, word index and count."""

    def encode_pairs() -> Arrays:
        contexts, words, counts = zip(*map(unpack, payloads))
        codes, ids = pd.factorize(
            np.concatenate([[NO_CONTEXT], *contexts, *words]), sort=True
        )
        contexts, words = codes[1:].reshape(2, -1)
        return ids, contexts * len(ids) + words, np.concatenate(counts)

    ids, pair_codes, counts = encode_pairs()
    order = np.argsort(pair_codes)
    run_starts = np.flatnonzero(np.diff(pair_codes[order], prepend=-1))
    return (
        ids,
        *np.divmod(pair_codes[order[run_starts]], len(ids)),
        np.add.reduceat(counts[order], run_starts),
    )


def _count_pairs(texts_df: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Return one row per shard with its pair counts, repeated bigrams and per-word totals."""

    def count_block_pairs(batches: Batches) -> Iterator[Arrays]:
        for block in split_into_blocks(batches, "text", _BLOCK_BYTES):
            tokens = directory.tokens(block["text"])
            pair_codes = np.append(
                tokens.codes, tokens.context_codes * len(tokens.ids) + tokens.codes
            )
            pair_codes, counts = np.unique(pair_codes, return_counts=True)
            yield *(
                tokens.ids[codes] for codes in np.divmod(pair_codes, len(tokens.ids))
            ), counts

    def partition_counts(
        arrays: Arrays, split: ShardSplitter
    ) -> Iterator[tuple[int, Arrays]]:
        for shard, indices in split(directory.shards(*arrays[:2])):
            yield shard, [column[indices] for column in arrays]

    def merge_shard(payloads: pa.Table) -> pa.Table:
        ids, contexts, words, counts = _merge_pair_counts(payloads["parcel"])
        is_bigram = contexts > 0
        is_repeated = is_bigram & (counts > 1)
        repeat_codes, id_indices = pd.factorize(
            np.append(contexts[is_repeated], words[is_repeated]), sort=True
        )
        return _single_row_table(
            shard=payloads["shard"][0],
            pairs=pack(ids, contexts, words, counts),
            repeats=pack(*np.split(repeat_codes, 2), counts[is_repeated]),
            repeat_words=ids[id_indices],
            word=ids[1:],
            count=_sum_by_index(words[~is_bigram], counts[~is_bigram], len(ids))[1:],
            context_tables=_sum_by_index(contexts[is_bigram], None, len(ids))[1:],
            parent_customers=_sum_by_index(words[is_bigram], None, len(ids))[1:],
        )

    array_cols = "repeat_words", "word", "count", "context_tables", "parent_customers"
    schema = ", ".join(
        [
            "shard int, pairs binary, repeats binary",
            *map("{} array<bigint>".format, array_cols),
        ]
    )
    payloads_df = route_to_shards(
        texts_df,
        count_block_pairs,
        partition_counts,
        directory.n_shards,
        directory.fan_out,
        summed,
    )
    return materialize(
        _group_by_shard(payloads_df, directory).applyInArrow(merge_shard, schema)
    )


def _sum_by_word(df: DataFrame) -> DataFrame:
    return df.groupBy("word").agg(*(F.sum(name).alias(name) for name in df.columns[1:]))


def _build_vocabulary(counts_df: DataFrame) -> tuple[_Vocabulary, int]:
    """Aggregate word counts across shards and return the vocabulary and total token count."""
    totals_df = _sum_by_word(
        counts_df.select(F.inline(F.arrays_zip(*_SEATING_COLUMNS, "count")))
    )
    is_singleton = F.col("count") == 1
    is_active = F.col("count") > F.least("context_tables", "parent_customers")
    words_df, metrics = materialize_measured(
        totals_df, tokens=F.sum("count"), single=F.count_if(is_singleton)
    )
    subsets = map(words_df.where, (is_active, ~is_active & ~is_singleton, is_singleton))
    return _Vocabulary(*subsets, metrics["single"]), metrics["tokens"] or 0


def _cogroup_with_words(
    shards_df: DataFrame, ids_col: str, words_df: DataFrame, directory: ShardDirectory
):
    """Cogroup each shard with the rows of ``words_df`` listed in its ``ids_col`` array."""
    shard_words_df = (
        shards_df.select("shard", F.explode(ids_col))
        .toDF("shard", "word")
        .join(words_df, "word")
    )
    return _group_by_shard(shards_df.drop(ids_col), directory).cogroup(
        _group_by_shard(shard_words_df, directory)
    )


def _sample_parent_tables(
    vocabulary: _Vocabulary,
    previous: _Seating | None,
    sweep: int,
    directory: ShardDirectory,
    config: TrainingConfig,
) -> _Seating:
    """Sample each word's parent table count, or initialize it to 1 if there is no previous state."""
    words_df = empty_dataframe(
        [vocabulary.active.withColumn("is_active", F.lit(True)), vocabulary.idle]
    )
    rate = 0.0
    if previous:
        keys = config.keys(np.array([NO_CONTEXT]), sweep, _OPENNESS)
        [new_table_weight] = config.parent.draw_openness(
            np.array([previous.tables]), keys
        )
        rate = new_table_weight / (previous.n_words + 1)

    @F.pandas_udf("bigint")
    def sample_tables(ids: pd.Series, customers: pd.Series) -> pd.Series:
        keys = config.keys(directory.hashes(ids.to_numpy()), sweep, _PARENT_TABLES)
        return pd.Series(
            config.parent.draw_tables(
                customers.to_numpy(), np.full(len(ids), rate), keys
            )
        )

    parent_tables = (
        sample_tables("word", "parent_customers") if previous else F.lit(1).cast("long")
    )
    sampled_df, metrics = materialize_measured(
        words_df.withColumn("parent_tables", parent_tables),
        customers=F.sum("parent_customers"),
        tables=F.sum("parent_tables"),
        n_words=F.count("*"),
    )
    totals = {
        name: (total or 0) + vocabulary.n_single for name, total in metrics.items()
    }
    return _Seating(sampled_df, **totals)


def _sample_context_tables(
    counts_df: DataFrame,
    seating: _Seating,
    sweep: int,
    directory: ShardDirectory,
    config: TrainingConfig,
) -> DataFrame:
    """Sample each repeated pair's extra tables (beyond the first) and sum them by shard and word."""
    base_prob = seating.base_share(config)
    total_customers = seating.customers

    def sample_shard(shard: pa.Table, state: pa.Table) -> pa.Table:
        contexts, words, counts = unpack(shard["repeats"][0])
        state = state.sort_by("word").to_pandas()
        ids = directory.hashes(state["word"].to_numpy())
        parent_prior = config.parent
        new_table_weights = config.contexts.draw_openness(
            state["context_tables"].to_numpy(), config.keys(ids, sweep, _OPENNESS)
        )
        parent_weights = draw_gamma(
            (
                state["parent_customers"]
                - parent_prior.discount * state["parent_tables"]
            ).to_numpy(),
            config.keys(ids, sweep, _PARENT_WEIGHT),
        )
        parent_probs = (
            parent_weights / (parent_prior.strength + total_customers) + base_prob
        )
        rates = new_table_weights[contexts] * parent_probs[words]
        keys = config.keys(pair_keys(ids[contexts], ids[words]), sweep, _TABLES)
        extra_tables = config.contexts.draw_tables(counts, rates, keys) - 1
        by_context = _sum_by_index(contexts, extra_tables, len(ids))
        by_word = _sum_by_index(words, extra_tables, len(ids))
        has_extra = by_context + by_word > 0
        return _single_row_table(
            shard=shard["shard"][0],
            extra_tables=pack(extra_tables),
            word=state["word"].to_numpy()[has_extra],
            context_tables=by_context[has_extra],
            parent_customers=by_word[has_extra],
        )

    shards_df = counts_df.select("shard", "repeats", "repeat_words")
    array_fields = map("{} array<bigint>".format, _SEATING_COLUMNS)
    schema = ", ".join(["shard int, extra_tables binary", *array_fields])
    cogrouped = _cogroup_with_words(
        shards_df, "repeat_words", seating.words.where("is_active"), directory
    )
    return materialize(cogrouped.applyInArrow(sample_shard, schema))


def _average_word_stats(
    vocabulary: _Vocabulary, seatings: list[_Seating], config: TrainingConfig
) -> DataFrame:
    """Return each word's ``count``, mean ``context_tables`` and mean parent ``probability``."""

    def compute_probability(seating: _Seating, customers, tables):
        discounted_prob = config.parent.own_share(customers, tables, seating.customers)
        return discounted_prob + seating.base_share(config)

    parent_counts = F.col("parent_customers"), F.col("parent_tables")
    sample_dfs = (
        x.words.withColumn("probability", compute_probability(x, *parent_counts))
        for x in seatings
    )
    means = (
        F.avg(name).alias(name) for name in ("count", "context_tables", "probability")
    )
    averages_df = empty_dataframe(sample_dfs).groupBy("word").agg(*means)
    singleton_prob = F.lit(
        fmean(compute_probability(seating, 1, 1) for seating in seatings)
    )
    singletons_df = vocabulary.single.withColumn("probability", singleton_prob)
    return averages_df.union(singletons_df.select(averages_df.columns))


def _compute_weights(
    counts_df: DataFrame,
    sample_dfs: list[DataFrame],
    word_stats_df: DataFrame,
    unknown_prob: float,
    shared_threshold: float,
    directory: ShardDirectory,
    config: TrainingConfig,
) -> DataFrame:
    """Compute each shard's weights payload and the ``key, count, weight`` of its frequent pairs.

    A unigram weight combines the word's parent probability with its backoff weight as the next
    token's context. A bigram weight adds the contribution of the context's own tables.
    """
    prior = config.contexts

    def compute_shard_weights(shard: pa.Table, state: pa.Table) -> pa.Table:
        ids, contexts, words, counts = unpack(shard["pairs"].drop_null()[0])
        state = state.sort_by("word")
        customers, context_tables, parent_probs = (
            np.append(1.0, state[name].to_numpy())
            for name in ("count", "context_tables", "probability")
        )
        backoff = prior.parent_share(context_tables, customers)
        pair_tables = np.ones(len(counts))
        is_bigram = contexts > 0
        extra_tables = [
            unpack(payload)[0] for payload in shard["extra_tables"].drop_null()
        ]
        pair_tables[is_bigram & (counts > 1)] += np.mean(extra_tables, axis=0)
        discounted_probs = prior.own_share(counts, pair_tables, customers[contexts])
        gain = 1 + discounted_probs / (backoff[contexts] * parent_probs[words])
        factors = np.where(
            is_bigram, gain, (backoff * parent_probs / unknown_prob)[words]
        )
        weights = np.log10(factors).astype("<f4")
        is_shared = counts > shared_threshold
        return _single_row_table(
            shard=shard["shard"][0],
            parcel=pack(ids, contexts, words, counts, weights.view("<u4")),
            key=pair_keys(ids[contexts[is_shared]], ids[words[is_shared]]),
            count=counts[is_shared],
            weight=weights[is_shared],
        )

    extra_table_dfs = (df.select("shard", "extra_tables") for df in sample_dfs)
    shards_df = empty_dataframe(
        [counts_df.select("shard", "pairs", "word"), *extra_table_dfs]
    )
    schema = "shard int, parcel binary, key array<bigint>, count array<bigint>, weight array<float>"
    return _cogroup_with_words(
        shards_df, "word", word_stats_df, directory
    ).applyInArrow(compute_shard_weights, schema)


def fit_model(docs_df: DataFrame, config: TrainingConfig = TrainingConfig()) -> Model:
    """Fit the model on every token in the corpus, without pruning words or pairs.

    Null or empty text counts as one end token, and rows are not deduplicated. Empty input yields a
    model containing only the unknown word. The result is independent of partitioning.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(text_or_empty().alias("text"))
    with frugal(spark), scratch_scope(spark) as persist:
        directory = _build_shard_directory(texts_df, config)
        counts_df = _count_pairs(texts_df, directory)
        vocabulary, n_tokens = _build_vocabulary(counts_df)

        seatings, sample_dfs = [
            _sample_parent_tables(vocabulary, None, 0, directory, config)
        ], []
        for sweep in range(1, config.burn_in + config.samples + 1):
            sample_dfs.append(
                _sample_context_tables(
                    counts_df, seatings[-1], sweep, directory, config
                )
            )
            deltas_df = sample_dfs[-1].select(F.inline(F.arrays_zip(*_SEATING_COLUMNS)))
            updated_vocab = vocabulary._replace(
                active=_sum_by_word(empty_dataframe([vocabulary.active, deltas_df]))
            )
            seatings.append(
                _sample_parent_tables(
                    updated_vocab, seatings[-1], sweep, directory, config
                )
            )

        seatings, sample_dfs = (
            seatings[-config.samples :],
            sample_dfs[-config.samples :],
        )
        unknown_prob = fmean(seating.base_share(config) for seating in seatings)
        word_stats_df = _average_word_stats(vocabulary, seatings, config)
        shared_threshold = n_tokens / config.max_shared
        shards_df = persist(
            _compute_weights(
                counts_df,
                sample_dfs,
                word_stats_df,
                unknown_prob,
                shared_threshold,
                directory,
                config,
            )
        )
    shared = shards_df.select(
        F.inline(F.arrays_zip("key", "count", "weight"))
    ).toArrow()
    payloads_df = shards_df.select("shard", "parcel")
    return Model(
        directory,
        payloads_df,
        shared,
        n_tokens,
        seatings[0].n_words,
        math.log10(unknown_prob),
    )
