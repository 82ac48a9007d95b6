"""Score documents with a fitted model.

Frequent pairs are scored map-side to avoid hot keys in the shuffle. The remaining pairs are routed
to their shards, which emit partial sums that are then aggregated per document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.llm.batches import split_into_blocks
from cratebook.llm.expressions import text_or_empty
from cratebook.llm.frames import frugal, add_prefilter_flag
from cratebook.llm.language_model.fit import Model
from cratebook.llm.language_model.pairs import (
    NO_CONTEXT,
    ShardDirectory,
    hashed_ids,
    pair_keys,
)
from cratebook.llm.language_model.parcels import (
    Arrays,
    Batches,
    ShardSplitter,
    route_to_shards,
    concat_payloads,
    summed,
    unpack,
)
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

_BLOCK_BYTES = 4 << 20

# A document's row key and partial sums. Payloads store the two doubles as int64 bit patterns.
_ROW_KEY_COLUMNS = ["id", "checksum"]
_SUM_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "counts": "double",
    "weights": "double",
}


class _Weights:
    """Lookup table of counts and weights by pair key. Index -1 holds zeros for unseen pairs."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        self._keys = pd.Index(keys, np.int64)
        self._log_counts = np.append(np.log10(counts + 1), 0.0)
        self._weights = np.append(weights, 0.0).astype(np.float64)

    @classmethod
    def of_shard(cls, payload: pa.Scalar) -> "_Weights":
        ids, contexts, words, counts, weights = unpack(payload)
        return cls(
            pair_keys(ids[contexts], ids[words]),
            counts,
            weights.astype("<u4").view("<f4"),
        )

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(pair_keys(contexts, words))

    def added(
        self,
        doc_cols: Arrays,
        lengths: np.ndarray,
        contexts: np.ndarray,
        indices: np.ndarray,
    ) -> Arrays:
        """Add each document's pairs to its sums of known words, log10(count + 1) and weights."""
        *passthrough, n_known, counts, weights = doc_cols
        starts = lengths.cumsum() - lengths
        log_counts = self._log_counts[np.where(contexts == NO_CONTEXT, indices, -1)]
        n_known = n_known + np.add.reduceat(log_counts > 0, starts, dtype=np.int64)
        counts = counts.view(np.float64) + np.add.reduceat(log_counts, starts)
        weights = weights.view(np.float64) + np.add.reduceat(
            self._weights[indices], starts
        )
        return *passthrough, n_known, counts.view(np.int64), weights.view(np.int64)


def _add_row_key(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with a row key that distinguishes different texts sharing an id.

    The key is sent to every shard a document queries, so the checksum is left at 0, which
    compresses away, unless the id may be duplicated.
    """
    id_col = F.zeroifnull(F.col("doc_id").cast("long")).alias("id")
    df = docs_df.select("doc_id", id_col, text_or_empty().alias("text"))
    duplicate_ids_df = materialize(df.groupBy("id").count().where("count > 1"))
    checksum = (
        F.when(F.col("may_repeat"), F.xxhash64("text")).otherwise(0).alias("checksum")
    )
    return add_prefilter_flag(df, duplicate_ids_df, "id", "may_repeat").select(
        "doc_id", "id", checksum, "text"
    )


def _build_lookup_requests(keyed_df: DataFrame, model: Model) -> DataFrame:
    """Build request payloads with each document's key, partial sums and unresolved pairs."""
    directory = model.directory
    shared = [column.to_numpy() for column in model.shared.columns]

    def build_requests(batches: Batches) -> Iterator[Arrays]:
        shared_weights = _Weights(*shared)
        for block in split_into_blocks(batches, "text", _BLOCK_BYTES):
            tokens = directory.tokens(block["text"])
            row_keys = [block[name].to_numpy() for name in _ROW_KEY_COLUMNS]
            # Each token produces two pairs: its unigram, then its bigram.
            words = np.repeat(tokens.ids[tokens.codes], 2)
            lengths = 2 * tokens.lengths
            contexts = np.full(len(words), NO_CONTEXT)
            contexts[1::2] = tokens.ids[tokens.context_codes]
            indices = shared_weights.find(contexts, words)
            doc_cols = *row_keys, tokens.lengths, *np.zeros((3, len(block)), np.int64)
            n_unresolved = np.add.reduceat(
                indices < 0, lengths.cumsum() - lengths, dtype=np.int64
            )
            # Partial sums are sent with a document's first pair, so prepend a sentinel pair that
            # has no match in any shard.
            starts = n_unresolved.cumsum() - n_unresolved
            yield (
                *shared_weights.added(doc_cols, lengths, contexts, indices),
                n_unresolved + 1,
                np.insert(contexts[indices < 0], starts, NO_CONTEXT),
                np.insert(words[indices < 0], starts, hashed_ids(pair_keys(*row_keys))),
            )

    def partition_requests(
        arrays: Arrays, split: ShardSplitter
    ) -> Iterator[tuple[int, Arrays]]:
        ids, checksums, *sums, lengths, contexts, words = arrays
        pair_to_doc = np.repeat(np.arange(len(ids)), lengths)
        starts = lengths.cumsum() - lengths
        for shard, indices in split(directory.shards(contexts, words)):
            run_starts = np.flatnonzero(np.diff(pair_to_doc[indices], prepend=-1))
            doc_indices = pair_to_doc[indices[run_starts]]
            partial_sums = (
                column[doc_indices] * (indices[run_starts] == starts[doc_indices])
                for column in sums
            )
            pairs = (
                np.diff(run_starts, append=len(indices)),
                contexts[indices],
                words[indices],
            )
            yield shard, (
                ids[doc_indices],
                checksums[doc_indices],
                *partial_sums,
                *pairs,
            )

    texts_df = keyed_df.select(*_ROW_KEY_COLUMNS, "text")
    return route_to_shards(
        texts_df,
        build_requests,
        partition_requests,
        directory.n_shards,
        directory.fan_out,
    )


def _process_lookup_requests(batches: Batches) -> Iterator[Arrays]:
    """Stream lookup requests against a shard's weights, which must come first in the partition."""
    shard_weights = _Weights(*np.empty((3, 0), np.int64))
    for block in split_into_blocks(batches, "parcel", _BLOCK_BYTES):
        results = []
        for is_request, payload in zip(
            block["is_question"].to_pylist(), block["parcel"]
        ):
            if is_request:
                *doc_cols, lengths, contexts, words = unpack(payload)
                results.append(
                    shard_weights.added(
                        doc_cols, lengths, contexts, shard_weights.find(contexts, words)
                    )
                )
            else:
                shard_weights = _Weights.of_shard(payload)
        if results:
            yield [np.concatenate(column) for column in zip(*results)]


def _aggregate_partial_scores(
    sharded_df: DataFrame, directory: ShardDirectory
) -> DataFrame:
    def partition_by_row_key(
        arrays: Arrays, split: ShardSplitter
    ) -> Iterator[tuple[int, Arrays]]:
        for shard, indices in split(pair_keys(*arrays[:2]) % directory.n_shards):
            yield shard, [column[indices] for column in arrays]

    def sum_scores(batches: Batches) -> Batches:
        for *int_cols, counts, weights in concat_payloads(batches):
            columns = [*int_cols, counts.view(np.float64), weights.view(np.float64)]
            yield pa.record_batch(
                summed(columns), [*_ROW_KEY_COLUMNS, *_SUM_COLUMN_TYPES]
            )

    results_df = route_to_shards(
        sharded_df,
        _process_lookup_requests,
        partition_by_row_key,
        directory.n_shards,
        directory.fan_out,
    )
    schema = ", ".join(
        map(
            " ".join,
            (dict.fromkeys(_ROW_KEY_COLUMNS, "bigint") | _SUM_COLUMN_TYPES).items(),
        )
    )
    partial_df = results_df.repartitionById(directory.n_shards, "shard").mapInArrow(
        sum_scores, schema
    )
    return partial_df.groupBy(_ROW_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)
    )


def score_documents(docs_df: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for each input row.

    ``score`` is the log10 probability of the full text, and ``n_known`` counts in-vocabulary
    tokens. ``unigram_score`` is a baseline from a unigram model with add-one smoothing.

    Null or empty text counts as one end token. Rows with null or duplicate ids are preserved.
    """
    keyed_df = _add_row_key(docs_df)
    requests_df = _build_lookup_requests(keyed_df, model).withColumn(
        "is_question", F.lit(True)
    )
    payloads_df = requests_df.unionByName(
        model.shards.withColumn("is_question", F.lit(False))
    )
    sharded_df = payloads_df.repartitionById(model.directory.n_shards, "shard")
    weights_first_df = sharded_df.sortWithinPartitions("is_question")
    with frugal(docs_df.sparkSession):
        totals_df = materialize(
            _aggregate_partial_scores(weights_first_df, model.directory)
        )

    # Duplicate rows are summed under the same key, so divide the totals by the row count.
    keys_df = keyed_df.select("doc_id", *_ROW_KEY_COLUMNS)
    doc_totals_df = totals_df.join(
        keys_df.groupBy(_ROW_KEY_COLUMNS).count(), _ROW_KEY_COLUMNS
    ).withColumns(
        {
            name: (F.col(name) / F.col("count")).cast(dtype)
            for name, dtype in _SUM_COLUMN_TYPES.items()
        }
    )
    n_tokens = F.col("n_tokens")
    unigram_score = F.col("counts") - n_tokens * math.log10(
        model.n_tokens + model.n_words + 1
    )
    score = F.col("weights") + n_tokens * model.unknown
    return lookup_join(keys_df, doc_totals_df, _ROW_KEY_COLUMNS).select(
        "doc_id",
        "n_tokens",
        "n_known",
        unigram_score.alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
