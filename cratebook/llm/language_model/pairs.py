"""Tokenize text into (context, word) pairs and assign each pair to a model shard.

A unigram is represented as a pair whose context is ``NO_CONTEXT``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cratebook.llm.batches import split_words
from cratebook.llm.language_model.seating import mix_hash

NO_CONTEXT, END = 0, 1

# Flag bit that distinguishes 62-bit word hashes from the rank-based ids of frequent words.
_HASHED_ID_FLAG = 1 << 62


def hashed_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> 2 | _HASHED_ID_FLAG).view(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return hashed_ids(np.fromiter(hashes, np.uint64, len(words)))


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix_hash(contexts, words).view(np.int64)


class TokenBlock(NamedTuple):
    """Dictionary-encoded tokens for a block of documents.

    The token sequence is ``ids[codes]``, with ``ids`` sorted ascending from 0. ``lengths`` holds
    the token count of each document.
    """

    ids: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def context_codes(self) -> np.ndarray:
        return np.roll(self.codes, 1)


@dataclass(frozen=True)
class ShardDirectory:
    """Routing metadata sent to every task: ``frequent`` word hashes by rank and the shard count."""

    frequent: np.ndarray
    n_shards: int
    fan_out: int

    def tokens(self, texts: pa.Array) -> TokenBlock:
        """Tokenize texts, using compact rank-based ids for frequent words and hashes otherwise."""
        unique_words, codes, offsets = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(unique_words)
        ranks = pd.Index(self.frequent).get_indexer(hashes)
        unsorted_ids = np.append(
            np.where(ranks < 0, hashes, ranks + END + 1), [NO_CONTEXT, END]
        )
        ids, inverse = np.unique(unsorted_ids, return_inverse=True)
        return TokenBlock(
            ids, np.insert(inverse[codes], offsets[1:], END), np.diff(offsets) + 1
        )

    def hashes(self, ids: np.ndarray) -> np.ndarray:
        """Map rank-based ids back to word hashes, leaving other ids unchanged."""
        hash_by_id = np.append([NO_CONTEXT, END], self.frequent)
        return np.where(ids >= _HASHED_ID_FLAG, ids, hash_by_id.take(ids, mode="clip"))

    def shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Assign shards, co-locating a rare word's pairs and spreading those of a frequent word."""
        rarer_ids = np.maximum(contexts, words)
        return (
            mix_hash(
                np.where(
                    rarer_ids >= _HASHED_ID_FLAG, rarer_ids, contexts << 31 | words
                ),
                0,
            )
            % self.n_shards
        )
