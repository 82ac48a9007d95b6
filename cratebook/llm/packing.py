"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each partition is packed in one streaming pass with a fixed number of open context windows (Csirik
and Johnson, 2001). Only the windows still open at the end are shuffled and merged across partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cratebook.llm.batches import split_into_blocks
from cratebook.llm.expressions import text_or_empty
from cratebook.llm.tokens import TextEncoder
from cratebook.operators.joins import empty_dataframe
from cratebook.workspace import materialize_measured

# Token ids are stored as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 8 << 20
_ROWS_PER_BATCH = 1024
_INT_COLUMNS = (
    "doc_id",
    "start",
    "doc_tokens",
    "length",
    "sequence_id",
    "offset",
    "packer",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INT_COLUMNS, pa.int64()) | {"token_ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``capacity`` tokens per sequence and up to ``open_windows`` per task.

    A window evicted with more than ``max_padding`` free tokens is first filled with a prefix of
    the piece that didn't fit; set it to ``capacity`` to split only oversized documents.
    Each merge task combines the leftover pieces of ``merge_width`` upstream tasks.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    merge_width: int = 32


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece | None:
        """Append as much of the piece as fits, and return the remainder, if any."""
        head = piece.ids[: self.free]
        rest = piece.ids[self.free :]
        self.pieces.append(piece._replace(ids=head.copy()))
        self.free -= len(head)
        return (
            piece._replace(start=piece.start + len(head), ids=rest)
            if len(rest)
            else None
        )


class _Packer:
    """Best-fit packer that tracks one task's open windows, sorted fullest first."""

    def __init__(self, layout: PackingConfig):
        self.layout = layout
        self.open: list[_Window] = []

    def place(self, piece: _Piece | None) -> Iterator[_Window]:
        """Add the piece to the fullest window it fits in, and yield any windows that close."""
        layout = self.layout
        by_free_space = attrgetter("free")
        while piece:
            best_fit = bisect_left(self.open, len(piece.ids), key=by_free_space)
            if best_fit < len(self.open):
                window = self.open.pop(best_fit)
            elif (
                len(self.open) < layout.open_windows
                or len(piece.ids) >= layout.capacity
            ):
                window = _Window(layout.capacity)
            else:
                window = self.open.pop(0)
                if window.free <= layout.max_padding:
                    yield window
                    continue
            piece = window.take(piece)
            if window.free:
                insort(self.open, window, key=by_free_space)
            else:
                yield window

    def drain(self) -> Iterator[_Window]:
        """Close and yield all windows, filling the fullest with pieces from the emptiest."""
        while self.open:
            window = self.open.pop(0)
            while self.open and window.free > self.layout.max_padding:
                source_window = self.open[-1]
                piece = source_window.pieces.pop()
                source_window.free += len(piece.ids)
                if rest := window.take(piece):
                    source_window.take(rest)
                elif not source_window.pieces:
                    self.open.pop()
            yield window


def _pack(
    pieces: Iterable[_Piece],
    layout: PackingConfig,
    level: int,
    packer_id: int,
    is_last: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one packer's record batches at a merge level. Leftovers have a null sequence id."""
    packer = _Packer(layout)

    def iter_closed_windows() -> Iterator[_Window]:
        for piece in pieces:
            yield from packer.place(piece)
        if is_last:
            yield from packer.drain()

    def window_to_rows(window: _Window, sequence_id: int | None) -> Iterator[tuple]:
        offset = 0
        for *metadata, ids in window.pieces:
            yield *metadata, len(ids), sequence_id, offset, packer_id, ids.tobytes()
            offset += len(ids)

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(
            iter_closed_windows(), level << 58 | packer_id << 32
        ):
            yield from window_to_rows(window, sequence_id)
        for window in packer.open:
            yield from window_to_rows(window, None)

    for chunk in batched(iter_rows(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_PIECE_SCHEMA)


def _repack_leftovers(
    leftovers: DataFrame, layout: PackingConfig, level: int, is_last: bool
) -> DataFrame:
    def repack(rows: pa.Table) -> pa.Table:
        packer_id = rows["packer"][0].as_py()
        rows = rows.sort_by(
            [(name, "descending") for name in ("length", "doc_id", "start")]
        )
        pieces = (
            _Piece(
                x["doc_id"],
                x["start"],
                x["doc_tokens"],
                np.frombuffer(x["token_ids"], ID_TYPE),
            )
            for x in rows.to_pylist()
        )
        return pa.Table.from_batches(
            _pack(pieces, layout, level, packer_id, is_last), _PIECE_SCHEMA
        )

    merge_group_id = F.floor(F.col("packer") / layout.merge_width)
    groups = leftovers.withColumn("packer", merge_group_id).groupBy("packer")
    return groups.applyInArrow(repack, from_arrow_schema(_PIECE_SCHEMA))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    layout: PackingConfig = PackingConfig(),
    encoder: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per packed piece.

    ``tokenizer`` is a definition from ``read_tokenizer``. A piece's ``token_ids`` holds ``length``
    of its document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at ``offset`` in
    sequence ``sequence_id``. Sequence ids are unique but not consecutive, and the packing depends
    on the input partitioning. The result is materialized, so it doesn't change when an executor
    is lost.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including rows with
    null or duplicate ids.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tokenize_docs() -> Iterator[_Piece]:
            text_encoder = None
            for block in split_into_blocks(batches, "text", _BLOCK_BYTES):
                text_encoder = text_encoder or encoder(tokenizer)
                for doc_id, ids in zip(
                    block["doc_id"].to_pylist(), text_encoder.encode(block["text"])
                ):
                    yield _Piece(
                        doc_id, 0, len(ids) + 1, np.append(ids, eos_id).astype(ID_TYPE)
                    )

        return _pack(
            tokenize_docs(), layout, 0, TaskContext.get().partitionId(), is_last=False
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    packed = texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    levels = []
    is_leftover = F.col("sequence_id").isNull()
    while True:
        packed, metrics = materialize_measured(
            packed, last=F.max(F.when(is_leftover, F.col("packer")))
        )
        levels.append(packed.where(~is_leftover))
        if metrics["last"] is None:
            return empty_dataframe(levels).drop("packer")
        is_last = metrics["last"] < layout.merge_width
        packed = _repack_leftovers(
            packed.where(is_leftover), layout, len(levels), is_last
        )


def assemble_sequences(
    pieces: DataFrame, layout: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return ``token_ids`` and ``piece_lengths`` (for attention masks) per ``sequence_id``.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n")
    )
    pad_length = (
        F.when(F.bit_count("n") == 1, 0)
        .otherwise(layout.capacity - F.col("n"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences.select(
        "sequence_id", F.concat(ids, padding).alias("token_ids"), lengths
    )
