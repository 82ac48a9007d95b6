"""Column expressions for text processing, optimized for very long documents."""

from collections.abc import Callable
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace; terms are runs of letters and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SCAN_BLOCK = 64


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(lowercased)


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark's subexpression elimination does not apply inside lambdas, so an array referenced in one
    would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def between(start: Column, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return between(F.lit(0), count.cast("int"))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an exclusive prefix scan starting from 0 (a prefix sum by default).

    Appending to an array copies it, so the array is scanned in blocks.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.slice(
            F.aggregate(values, F.array(initial), accumulate), 1, F.size(values)
        )

    def split_blocks(values: Column) -> Column:
        block_indices = indices(F.ceil(F.size(values) / _SCAN_BLOCK))
        return F.transform(
            block_indices, lambda i: F.slice(values, i * _SCAN_BLOCK + 1, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, zero, lambda acc, x: combine(acc, x)),
        )
        return F.flatten(F.zip_with(blocks, scan(block_totals, zero), scan))

    return let(let(numbers, split_blocks), scan_blocks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` per match, with zero-based, end-exclusive code point offsets."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(value: Column, start: Column) -> Column:
            end = start + F.length(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        strides = F.transform(matches, lambda value, i: gaps[i] + F.length(value))
        starts = F.transform(
            exclusive_scan(strides), lambda offset, i: offset + gaps[i]
        )
        return F.zip_with(matches, starts, to_span)

    def build_spans_or_empty(matches: Column) -> Column:
        gap_lengths = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        spans = let(gap_lengths, lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_all(text, pattern), build_spans_or_empty)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``slice_code_points`` can slice it without scanning."""
    # Prepend a space so a byte order mark in the text is not mistaken for the encoding's own.
    return F.encode(F.concat(F.lit(" "), text), "UTF-32")


def slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the substring ``[start, end)`` from the output of ``to_code_points``."""
    span_bytes = F.substring(
        encoded, (start * 4 + 5).cast("int"), ((end - start) * 4).cast("int")
    )
    return F.substr(
        F.decode(F.concat(F.substring(encoded, 1, 4), span_bytes), "UTF-32"), F.lit(2)
    )
