"""Format conversations with typed content parts as training text with a loss mask.

Each turn is rendered as ``<|turn|>role<|says|>content<|end|>``, with its content parts joined by
newlines. Text is escaped, and an image, audio clip or document is replaced by a placeholder such as
``<|image|>``, whose reference and expanded token count are recorded alongside the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import (
    WORD_PATTERN,
    to_code_points,
    slice_code_points,
    let,
    exclusive_scan,
    total,
)

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
TURNS_PER_SEGMENT = 1024

# Content part schema. ``ref`` points to an attachment; the last four fields describe its size.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Matches what follows the opening bracket of a control sequence: ``<|``, ``<s>``, ``</s>``,
# ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``.
_CONTROL_SUFFIX_PATTERN = r"(?:\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Insert a backslash after each control sequence's opening bracket, even if already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_SUFFIX_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_SUFFIX_PATTERN})", "$1")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    values = {"type": F.lit(part_type)} | fields
    typed_fields = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return F.struct(*typed_fields)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes its expanded token count.

    Each ``visit_<type>`` returns ``(text, tokens)`` columns; override it to support another model.
    Text counts as one token per word, and an attachment as at least one even if its size is unknown.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        text = F.coalesce(part["text"], F.lit(""))
        return escape(text), F.regexp_count(text, F.lit(WORD_PATTERN))

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        n_cols, n_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", n_cols * n_rows)

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return self.placeholder(
            "audio", F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return self.placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def visit_other(self, part: Column) -> tuple[Column, Column]:
        return self.placeholder("attachment", F.lit(1))

    def placeholder(self, name: str, n_tokens: Column) -> tuple[Column, Column]:
        return F.lit(f"<|{name}|>"), F.greatest(n_tokens, F.lit(1))

    def visit(self, part: Column) -> Column:
        """Render a part as a ``type, ref, text, tokens`` struct. A null type defaults to text."""
        part_type = F.coalesce(part["type"], F.lit("text"))

        def render(method: Callable[[Column], tuple[Column, Column]]) -> Column:
            text, n_tokens = method(part)
            return _struct(
                type=part_type, ref=part["ref"], text=text, tokens=n_tokens.cast("long")
            )

        return (
            F.when(part_type == "text", render(self.visit_text))
            .when(part_type == "image", render(self.visit_image))
            .when(part_type == "audio", render(self.visit_audio))
            .when(part_type == "document", render(self.visit_document))
            .otherwise(render(self.visit_other))
        )


def _build_turn_pieces(role: Column, visitor: PartVisitor, trained_role: str) -> Column:
    """Render a turn as an ordered array of ``type, ref, text, tokens, trained`` structs."""

    def build_markup(text: Column, n_tokens: int) -> Column:
        null_str = F.lit(None).cast("string")
        count = F.lit(n_tokens).cast("long")
        return F.array(
            _struct(
                type=null_str,
                ref=null_str,
                text=text,
                tokens=count,
                trained=F.lit(False),
            )
        )

    def format_part(piece: Column, index: Column) -> Column:
        is_trained = (role == trained_role) & (piece["type"] == "text")
        flagged = F.array(piece.withField("trained", is_trained))
        return F.when(index == 0, flagged).otherwise(
            F.concat(build_markup(F.lit("\n"), 0), flagged)
        )

    rendered = F.transform(
        F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
    )
    header = build_markup(F.concat(F.lit(TURN), escape(role), F.lit(SAYS)), 3)
    return F.concat(
        header,
        F.flatten(F.transform(rendered, format_part)),
        build_markup(F.lit(END), 1),
    )


def _assemble_pieces(pieces: Column) -> Column:
    def add_offsets(piece: Column, start: Column) -> Column:
        return piece.withField("start", start).withField(
            "end", start + F.length(piece["text"])
        )

    def select_spans(
        spans: Column, predicate: Callable[[Column], Column], *names: str
    ) -> Column:
        matches = F.filter(spans, predicate)
        return F.transform(
            matches, lambda piece: _struct(**{name: piece[name] for name in names})
        )

    def build_result(spans: Column) -> Column:
        attachment_fields = "type", "ref", "start", "end", "tokens"
        return _struct(
            text=F.array_join(spans["text"], ""),
            loss_spans=select_spans(
                spans, lambda piece: piece["trained"], "start", "end"
            ),
            attachments=select_spans(
                spans, lambda piece: piece["type"] != "text", *attachment_fields
            ),
            expanded_tokens=total(spans["tokens"]),
        )

    starts = exclusive_scan(F.transform(pieces, lambda piece: F.length(piece["text"])))
    return let(F.zip_with(pieces, starts, add_offsets), build_result)


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``conv_id, turn, role`` rows, taking content from ``parts`` or the ``text`` column.

    Returns ``conv_id, segment, text, loss_spans, attachments, expanded_tokens``. Turns are grouped
    into segments by ``turn div turns_per_segment``, so a very long conversation is never collected
    in one task. Concatenate its segments in order to get the full text. Spans are code point
    offsets within a segment. Loss spans cover only the text parts of ``trained_role``.

    Null roles, texts and part lists are treated as empty, and null turn numbers sort last. Turns
    with duplicate numbers are all kept, ordered by role and content. Null ids form one conversation.
    """
    parts = (
        F.array(content_part("text", text=F.col("text"))) if parts is None else parts
    )
    normalized_df = turns_df.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        parts.alias("parts"),
    )
    pieces = _build_turn_pieces(F.col("role"), visitor, trained_role).alias("pieces")
    segment = F.expr(f"turn div {int(turns_per_segment)}").alias("segment")
    segments_df = normalized_df.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", pieces))).alias("turns")
    )
    formatted = let(F.flatten("turns.pieces"), _assemble_pieces)
    return segments_df.select("conv_id", "segment", F.inline(F.array(formatted)))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role, content`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            F.split_part(turn, F.lit(SAYS), F.lit(index)) for index in (1, 2)
        )
        return _struct(
            role=unescape(F.substr(role, F.lit(len(TURN) + 1))),
            content=unescape(content),
        )

    return F.transform(F.array_remove(F.split(text, rf"\Q{END}\E"), ""), parse_turn)


def extract_span_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the given spans of a formatted text."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            spans,
            lambda span: unescape(
                slice_code_points(encoded, span["start"], span["end"])
            ),
        )

    return F.array_join(let(to_code_points(text), slice_spans), "")
