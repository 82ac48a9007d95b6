"""Find license texts and notices in documents.

Templates and documents are fingerprinted by winnowing their character n-grams (Schleimer, Wilkerson
and Aiken, 2003). An inverted index finds candidate passages with enough of a template's
fingerprints close together. Each candidate is then verified by banded word-level alignment.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cratebook.llm.batches import split_into_blocks
from cratebook.llm.expressions import text_or_empty
from cratebook.llm.license_templates import TEMPLATES, LicenseTemplate

# Any shared run of NGRAM_SIZE + WINDOW_SIZE - 1 letters guarantees a common fingerprint.
NGRAM_SIZE = 12
WINDOW_SIZE = 6
MIN_COVERAGE = 0.85
# This many aligned words count as a match regardless of template coverage.
MIN_WORDS = 30

_BLOCK_BYTES = 1 << 18
_FILTER_SLOTS = 1 << 18
_MATCH, _PENALTY = 2, 1
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "template", "diagonal"), pa.int64())
    | {"words": pa.list_(pa.string()), "starts": pa.list_(pa.int64())}
)


class _ScanResult(NamedTuple):
    """A text's word offsets, fingerprints, and the word index at which each fingerprint starts."""

    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    places: np.ndarray


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    n_windows = max(len(values) - WINDOW_SIZE + 1, 0)
    return ufunc.reduce(
        [values[shift : shift + n_windows] for shift in range(WINDOW_SIZE)]
    )


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes that are the minimum of some sliding window, and their offsets."""
    hashes = np.zeros(max(len(letters) - NGRAM_SIZE + 1, 0), np.uint32)
    if len(hashes) < WINDOW_SIZE:
        return hashes[:0], np.arange(0)
    for shift in range(NGRAM_SIZE):
        hashes += letters[shift : shift + len(hashes)]
        hashes *= 0x9E3779B1
    window_minima = np.pad(_sliding_reduce(np.minimum, hashes), WINDOW_SIZE - 1)
    positions = np.flatnonzero(hashes == _sliding_reduce(np.maximum, window_minima))
    return hashes[positions], positions


class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to template and word position."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        characters = map(chr, range(1 << 16))
        self._letters = np.array(
            [ord(x.lower()[0]) * x.isalnum() for x in characters], np.uint16
        )
        self._is_listed = np.ones(_FILTER_SLOTS, bool)
        self._postings = defaultdict(list)
        self._sizes = []
        self.words = []
        for template_id, template in enumerate(templates):
            scan = self._scan(template.text)
            if not len(scan.fingerprints):
                raise ValueError(
                    f"{template} has fewer than {NGRAM_SIZE + WINDOW_SIZE - 1} letters."
                )
            self.words.append(
                [template.text[a:b].lower() for a, b in zip(scan.starts, scan.ends)]
            )
            self._sizes.append(len(scan.fingerprints))
            for fingerprint, word_pos in zip(
                scan.fingerprints.tolist(), scan.places.tolist()
            ):
                self._postings[fingerprint].append((template_id, word_pos))
        self._is_listed = np.zeros(_FILTER_SLOTS, bool)
        self._is_listed[
            [fingerprint % _FILTER_SLOTS for fingerprint in self._postings]
        ] = True

    def band(self, template_id: int) -> int:
        """Return the maximum distance, in words, that an alignment may drift from the diagonal."""
        return 2 + len(self.words[template_id]) // 6

    def _scan(self, text: str) -> _ScanResult:
        letters = self._letters.take(
            np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
        )
        is_letter = letters > 0
        boundaries = np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        fingerprints, positions = winnow(letters[is_letter])
        passes_filter = self._is_listed[fingerprints % _FILTER_SLOTS]
        word_indices = np.searchsorted(
            np.cumsum(ends - starts), positions[passes_filter], "right"
        )
        return _ScanResult(starts, ends, fingerprints[passes_filter], word_indices)

    def candidates(
        self, texts: list[str], min_hit_ratios: Sequence[float]
    ) -> Iterator[tuple[int, dict]]:
        """Yield ``(text index, passage)`` for passages with enough of a template's fingerprints."""
        joined = "\n".join(texts)
        scan = self._scan(joined)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        first_words = np.searchsorted(scan.starts, text_starts)
        rows = np.searchsorted(first_words, scan.places, "right") - 1
        hit_counts = defaultdict(Counter)
        for row, fingerprint, word_pos in zip(*(x.tolist() for x in (rows, *scan[2:]))):
            for template_id, template_pos in self._postings.get(fingerprint, ()):
                hit_counts[row, template_id][word_pos - template_pos] += 1

        for (row, template_id), hits_by_diagonal in hit_counts.items():
            band = self.band(template_id)
            length = len(self.words[template_id])
            min_hits = int(min_hit_ratios[template_id] * self._sizes[template_id])
            for diagonal, _ in hits_by_diagonal.most_common():
                if diagonal not in hits_by_diagonal:
                    continue
                band_range = range(diagonal - band, diagonal + band + 1)
                if sum(hits_by_diagonal.pop(x, 0) for x in band_range) < min_hits:
                    continue
                first, last = np.clip(
                    [band_range[0], band_range[-1] + length],
                    *first_words[row : row + 2],
                )
                starts, ends = scan.starts[first:last], scan.ends[first:last]
                passage = {
                    "template": template_id,
                    "diagonal": diagonal - first,
                    "words": [
                        joined[start:end].lower() for start, end in zip(starts, ends)
                    ],
                    "starts": starts - text_starts[row],
                }
                yield row, passage


def align(
    template: Sequence[str], words: Sequence[str], diagonal: int, band: int
) -> tuple[int, list[int]]:
    """Return the score and matched word indices of the best local alignment within the band."""
    empty_cell = best = (0, None)
    prev_row = {}
    for centre, template_word in enumerate(template, diagonal):
        row = {}
        for pos in range(max(centre - band, 0), min(centre + band + 1, len(words))):
            score, path = prev_row.get(pos - 1, empty_cell)
            cell = score - _PENALTY, path
            if words[pos] == template_word:
                cell = score + _MATCH, (pos, path)
            for score, path in (
                prev_row.get(pos, empty_cell),
                row.get(pos - 1, empty_cell),
            ):
                if score - _PENALTY > cell[0]:
                    cell = score - _PENALTY, path
            if cell[0] > 0:
                row[pos] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    matched, path = [], best[1]
    while path:
        pos, path = path
        matched.append(pos)
    return best[0], matched[::-1]


def _find_candidates(
    docs: DataFrame, index: TemplateIndex, min_hit_ratios: Sequence[float]
) -> DataFrame:
    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, "text", _BLOCK_BYTES):
            row_keys = block.drop_columns("text").to_pylist()
            candidates = index.candidates(block["text"].to_pylist(), min_hit_ratios)
            if rows := [row_keys[row] | passage for row, passage in candidates]:
                yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)

    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(probe_index, from_arrow_schema(_CANDIDATE_SCHEMA))


def _align_candidates(candidates: DataFrame, index: TemplateIndex) -> DataFrame:
    @F.pandas_udf("score bigint, matched array<int>, coverage double, named boolean")
    def align_udf(
        template_ids: pd.Series, passages: pd.Series, diagonals: pd.Series
    ) -> pd.DataFrame:
        rows = []
        for template_id, words, diagonal in zip(template_ids, passages, diagonals):
            template_words = index.words[template_id]
            score, matched = align(
                template_words, list(words), diagonal, index.band(template_id)
            )
            span_words = list(words[matched[0] : matched[-1] + 1]) if matched else []
            # "Under the MIT License" identifies the license regardless of the preceding verb.
            names_license = (
                template_words[1:2] == ["under"] and span_words == template_words[1:]
            )
            rows.append(
                (score, matched, len(matched) / len(template_words), names_license)
            )
        return pd.DataFrame(rows, columns=["score", "matched", "coverage", "named"])

    # Licenses are skewed towards some sources, so rebalance before the expensive alignment.
    rebalanced = candidates.hint("rebalance")
    return rebalanced.select(
        "*", F.inline(F.array(align_udf("template", "words", "diagonal")))
    )


def _matched_word_spans() -> Column:
    """Return the ``start, end`` offsets of each run of consecutive matched words."""
    matched = F.col("matched")
    starts = F.col("starts")
    words = F.col("words")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            matched,
            lambda word_pos, i: ~F.get(matched, i + step).eqNullSafe(word_pos + step),
        )

    def build_span(first: Column, last: Column) -> Column:
        end = starts[last] + F.length(words[last])
        return F.struct(starts[first].alias("start"), end.alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        "start", "end", "template"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_passage = F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
    passage_window = Window.partitionBy("doc_id", "text_hash", "passage")
    rank = F.row_number().over(
        passage_window.orderBy(F.desc("score"), F.desc("coverage"), "template", "spans")
    )
    return (
        matches.withColumn("passage", F.when(is_new_passage, F.col("start")))
        .withColumn("passage", F.max("passage").over(doc_window))
        .withColumn("rank", rank)
        .where("rank = 1")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return one row per license match: ``doc_id, license, form, coverage, start, end, spans``.

    ``coverage`` is the fraction of the template's words found in the passage, in order and ignoring
    case and punctuation. ``spans`` are the matched ranges, as end-exclusive code point offsets.
    When matches overlap, only the highest-scoring one is reported. The index is sent to every task
    and its size depends only on the templates; only candidate passages are shuffled.

    A passage below ``min_coverage`` is still reported, with its actual coverage, if it matches at
    least ``min_words`` template words or is a notice that differs only in its verb.

    Texts without a license, including null and empty texts, produce no rows. Matches are
    deduplicated across rows with the same id (including null) and text.
    """
    index = TemplateIndex(templates)
    # One changed word invalidates the fingerprints of about three words, and more by chance.
    min_hit_ratios = [
        min_coverage**3 / 2 * min(min_words / len(words), 1) for words in index.words
    ]
    is_match = (F.col("coverage") >= min_coverage) | (F.size("matched") >= min_words)
    matches = _align_candidates(
        _find_candidates(docs, index, min_hit_ratios), index
    ).where(is_match | F.col("named"))
    matches = matches.withColumn("spans", _matched_word_spans()).withColumns(
        {"start": F.array_min("spans.start"), "end": F.array_max("spans.end")}
    )
    template_columns = (
        F.lit([getattr(template, name) for template in templates])[
            F.col("template")
        ].alias(name)
        for name in ("license", "form")
    )
    return _resolve_overlapping_matches(matches).select(
        "doc_id", *template_columns, "coverage", "start", "end", "spans"
    )
