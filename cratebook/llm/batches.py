"""Helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into blocks with about ``block_bytes`` in ``column``."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).to_numpy()
        block_ids = (np.cumsum(row_bytes) - row_bytes) // block_bytes
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
