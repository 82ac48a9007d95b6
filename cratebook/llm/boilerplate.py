"""Remove lines shared by many different sites, such as banners, footers and disclaimers.

A line's *site frequency* is the number of distinct sites that contain it. A line repeated a
million times on a single site has a site frequency of 1 and is kept.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import indices, let, text_or_empty
from cratebook.llm.frames import select_with_row_struct, prefilter
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.workspace import materialize, scratch_scope

MIN_SITES = 5
HLL_PRECISION = 10

# Maximum number of shared lines to broadcast to the executors, at 16 bytes each.
MAX_BROADCAST_LINES = 1_000_000

# Estimates within this many standard errors of the threshold are recounted exactly.
_ERROR_MARGIN_FACTOR = 6
_WHITE_SPACE = " \t\v\f\r"


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing whitespace. Return null for a blank line."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _line_hashes() -> Column:
    return F.transform(F.split(text_or_empty(), "\n"), _line_hash)


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64(site).alias("site_hash"),
        F.posexplode(_line_hashes()).alias("line_no", "line_hash"),
    ).filter(F.col("line_hash").isNotNull())


def _find_shared_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    """Return ``line_hash`` and ``first_doc_id`` for lines found on at least ``min_sites`` sites."""
    margin = _ERROR_MARGIN_FACTOR * 1.04 / math.sqrt(2**precision) * min_sites
    estimates = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", precision)).alias(
                "n_sites"
            ),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("n_sites") >= math.floor(min_sites - margin))
    )
    is_above_margin = F.col("n_sites") > math.ceil(min_sites + margin)
    borderline = estimates.filter(~is_above_margin).select("line_hash")
    exact_counts = (
        lookup_join(
            prefilter(lines, borderline, "line_hash"),
            borderline,
            "line_hash",
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site_hash").alias("n_sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("n_sites") >= min_sites)
    )
    return empty_dataframe([estimates.filter(is_above_margin), exact_counts]).drop(
        "n_sites"
    )


def _marked_in_place(
    docs: DataFrame, shared_lines: DataFrame, keep_first: bool
) -> DataFrame:
    """Return each ``row`` with the line numbers to remove (``doomed``), by broadcast lookup."""
    entries = (
        shared_lines.select("line_hash", F.xxhash64("first_doc_id"))
        .toArrow()
        .sort_by("line_hash")
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in entries.columns]
    )

    @F.arrow_udf("array<bigint>")
    def lookup_first_docs(hashes: pa.Array) -> pa.Array:
        """Return the hashed id of each shared line's first document, and null for other lines."""
        shared_hashes, first_doc_hashes = broadcast.value
        lookup_keys = hashes.values.fill_null(0).to_numpy()
        start, stop = (
            np.searchsorted(shared_hashes, lookup_keys, side)
            for side in ("left", "right")
        )
        positions = pa.array(
            start, mask=(start == stop) | np.asarray(hashes.values.is_null())
        )
        return pa.ListArray.from_arrays(
            hashes.offsets, pa.array(first_doc_hashes).take(positions)
        )

    def should_remove(line_number: Column) -> Column:
        first_doc_hash = F.col("firsts")[line_number]
        return (
            first_doc_hash != F.xxhash64("row.doc_id")
            if keep_first
            else first_doc_hash.isNotNull()
        )

    # Mark the UDF nondeterministic, or Spark would rerun it for a later filter on the cleaned text.
    rows = select_with_row_struct(
        docs, firsts=lookup_first_docs.asNondeterministic()(_line_hashes())
    )
    return rows.select(
        "row", F.filter(indices(F.size("firsts")), should_remove).alias("doomed")
    )


def _find_lines_to_remove(
    lines: DataFrame, shared_lines: DataFrame, keep_first: bool
) -> DataFrame:
    """Return the line numbers to remove (``doomed``) per affected ``doc_id`` and ``text_hash``."""
    matched = lookup_join(
        prefilter(lines, shared_lines, "line_hash"), shared_lines, "line_hash"
    )
    if keep_first:
        matched = matched.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    return matched.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("doomed")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = F.array_except(indices(F.size(lines)), line_numbers)
    return F.array_join(
        F.transform(remaining, lambda line_number: lines[line_number]), "\n"
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
    count_as: str | None = None,
    precision: int = HLL_PRECISION,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every input row.

    Each line hash gets a HyperLogLog sketch of its sites, with ``2**precision`` registers. Tasks
    build partial sketches and the aggregation merges them, so even the most frequent line costs
    only one sketch per task. Lines whose estimate is near the threshold are counted exactly.

    The hashes of the shared lines are broadcast, so texts are cleaned without a shuffle. Above
    ``MAX_BROADCAST_LINES``, a fallback join gives the same result and shuffles each text once.

    With ``keep_first``, a line is kept in the lowest-id document that contains it, so one copy of
    a widely mirrored article is retained. ``count_as`` names a column, added or replaced, for the
    number of lines removed.

    Null sites count as a single site. Blank lines and null texts are preserved. A text with all
    its lines removed becomes empty. Duplicate rows don't increase site frequency and are cleaned
    identically.
    """
    with scratch_scope(docs.sparkSession) as keep:
        lines = materialize(_explode_lines(docs, site))
        shared_lines = materialize(_find_shared_lines(lines, min_sites, precision))
        if shared_lines.count() <= MAX_BROADCAST_LINES:
            marked = _marked_in_place(docs, shared_lines, keep_first)
        else:
            lines_to_remove = keep(
                _find_lines_to_remove(lines, shared_lines, keep_first)
            )
            rows = select_with_row_struct(
                docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
            )
            marked = lookup_join(rows, lines_to_remove, ["doc_id", "text_hash"], "left")

    cleaned = let(
        F.split("row.text", "\n"), lambda lines: _remove_lines(lines, F.col("doomed"))
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.when(F.array_size("doomed") > 0, cleaned), "row.text")
    )
    if count_as:
        row = row.withField(
            f"`{count_as}`", F.zeroifnull(F.array_size("doomed")).cast("long")
        )
    return marked.select(row.alias("row")).select("row.*")
