"""Turn texts into token ids inside a task."""

import os
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cratebook.llm.batches import split_words

_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
_EMPTY_IDS = pa.array([], pa.large_list(pa.uint32()))

# The letters of Latin-1, and the punctuation that no special token ends in.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace(">", "")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition in a ``tokenizers`` JSON file. The folder defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _encode_in_batches(
    encode: Callable[[tuple[str, ...]], pa.Array], words: pa.Array
) -> pa.Array:
    calls = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
    return pa.concat_arrays([_EMPTY_IDS, *map(encode, calls)])


def _is_letters(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


class TextEncoder:
    """Encodes each text as a whole, without special tokens. Right for any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = (
            self._tokenizer.encode(x, add_special_tokens=False)
            for x in texts.to_pylist()
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encoded]


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, which is several times faster.

    Only for tokenizers that drop white space, so that a word's ids don't depend on its neighbours.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._ids = _EMPTY_IDS

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        distinct, codes, bounds = split_words(texts)
        by_word = self._ids_of(distinct.cast(pa.large_string())).take(codes)
        return np.split(
            by_word.flatten().to_numpy(), by_word.offsets.to_numpy()[bounds[1:-1]]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        places = self._remember(words)
        return self._ids.take(places)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Where the words are in the cache. It keeps those met first, which are the commonest."""
        known = self._words[:_CACHED_WORDS]
        known_ids = self._ids[:_CACHED_WORDS]
        # This way round, the hash table is built of the block's words and not of the whole cache.
        among_words = pc.index_in(known, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        met = np.flatnonzero(among_words >= 0)
        places[among_words[met]] = met
        is_new = places < 0
        new = words.filter(is_new)
        places[is_new] = len(known) + np.arange(len(new))
        self._ids = pa.concat_arrays([known_ids, self._encode_new(new)])
        self._words = pa.concat_arrays([known, new])
        return places

    def _encode_new(self, words: pa.Array) -> pa.Array:
        return _encode_in_batches(self._encode_words, words)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


class StemEncoder(WordEncoder):
    """Encodes a word's letters, its *stem*, apart from the punctuation after it.

    So "Rain", "rain," and "rain." are encoded once. Only for tokenizers like CLIP's, which also
    ignore case, encode each run of letters alone, and mark its last token with a suffix.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def _ids_of(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        has_stem = _is_letters(stems)
        heads = pc.if_else(has_stem, pc.ascii_lower(stems), words)
        tails = pc.if_else(has_stem, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        in_turn = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        by_part = super()._ids_of(parts.dictionary).take(in_turn)
        return pa.LargeListArray.from_arrays(
            by_part.offsets.to_numpy()[::2], by_part.values
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_stem = _is_letters(words)
        others = super()._encode_new(words.filter(~is_stem))
        stems = _encode_in_batches(self._encode_stems, words.filter(is_stem))
        places = (
            np.where(is_stem, len(others) + np.cumsum(is_stem), np.cumsum(~is_stem)) - 1
        )
        return pa.concat_arrays([others, stems]).take(places)

    def _encode_stems(self, stems: tuple[str, ...]) -> pa.Array:
        """The suffix shows where each stem ends, so the tokenizer need not track any offsets."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(stems)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self._is_last[ids]) + 1
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)
