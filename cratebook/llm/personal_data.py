"""PII detection patterns for email addresses, IP addresses, payment cards and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratebook.llm.expressions import find_all, let, find_match_spans, total


@dataclass(frozen=True)
class PiiType:
    """Detection rule for one PII type. Matches that fail ``is_valid`` are dropped, not retried.

    ``hint`` is a substring of every match, used as a prefilter: documents without it are skipped.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    hint: str = ""


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(number: Column) -> Column:
    def luhn_value(digit: Column, pos_from_end: Column) -> Column:
        weighted = digit.cast("int") * (pos_from_end % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card(digits: Column) -> Column:
        checksum = total(F.transform(F.reverse(digits), luhn_value))
        return F.size(digits).between(13, 19) & (checksum % 10 == 0)

    return let(find_all(number, "[0-9]"), is_valid_card)


def _is_phone_number(number: Column) -> Column:
    return F.regexp_count(number, F.lit("[0-9]")).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and regex stack overflows on long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PiiType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def find_personal_data(
    text: Column, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Return valid matches as ``start, end, value, kind``, in ``pii_types`` order, then by start.

    Each PII type is searched independently, so matches of different types may overlap.
    """

    def find_matches(pii_type: PiiType) -> Column:
        valid_spans = F.filter(
            find_match_spans(text, pii_type.pattern),
            lambda span: pii_type.is_valid(span["value"]),
        )
        tagged_spans = F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(pii_type.name))
        )
        return F.when(text.contains(pii_type.hint), tagged_spans).otherwise(F.array())

    return F.concat(*map(find_matches, pii_types))
