"""Missing-value detection, whitespace trimming and name normalization."""

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets and pandas. They are matched exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Delimiter between artist names in a list of credits.
NAME_SEPARATOR = ", "

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The combining marks treated as accents: the general blocks, Hebrew and Arabic points, kana
# voicing and variation selectors. Hindi and Thai vowel signs are excluded.
ACCENT_PATTERN = (
    r"[\u0300-\u036f\u0591-\u05bd\u05bf\u05c1\u05c2\u064b-\u065f\u1ab0-\u1aff\u1dc0-\u1dff"
    r"\u20d0-\u20ff\u3099\u309a\ufe00-\ufe0f\ufe20-\ufe2f]"
)


@cache
def is_missing(column: str) -> Column:
    """Check whether a raw value is null or one of the missing-value tokens."""
    return F.col(column).isNull() | F.col(column).isin(*MISSING_TOKENS)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


@cache
def _build_decomposition_map() -> dict[str, str]:
    """Map each character with a table-defined decomposition to its NFD form without accents."""
    characters = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    # Some Python versions also list the 11,172 Hangul syllables, too many for a JVM pattern.
    characters = (char for char in characters if not "가" <= char <= "힣")
    nfd_forms = {char: unicodedata.normalize("NFD", char) for char in characters}
    return {
        char: re.sub(ACCENT_PATTERN, "", nfd)
        for char, nfd in nfd_forms.items()
        if nfd != char
    }


@cache
def _build_combining_mark_pattern() -> str:
    """Build a regex for any combining mark, as the JVM's class uses an older Unicode version."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    runs = re.finditer("M+", "".join(category[0] for category in categories))
    return f"[{''.join(f'{chr(run.start())}-{chr(run.end() - 1)}' for run in runs)}]"


def _decompose(text: Column) -> Column:
    """Decompose each character. Most map to one letter; Hangul is decomposed algorithmically."""
    single_char = {
        char: nfd for char, nfd in _build_decomposition_map().items() if len(nfd) == 1
    }
    multi_char = {
        char: nfd for char, nfd in _build_decomposition_map().items() if len(nfd) > 1
    }
    multi_char_map = F.str_to_map(F.lit(",".join(map(":".join, multi_char.items()))))

    def get_jamo(base: int, count: int, index: Column) -> Column:
        alphabet = "".join(map(chr, range(base, base + count)))
        return F.substring(F.lit(alphabet), index.cast("int") + 1, 1)

    def decompose_char(char: Column) -> Column:
        syllable_index = F.ascii(char) - ord("가")
        initial = get_jamo(0x1100, 19, syllable_index / (21 * 28))
        vowel = get_jamo(0x1161, 21, syllable_index / 28 % 21)
        final = F.when(
            syllable_index % 28 > 0, get_jamo(0x11A8, 27, syllable_index % 28 - 1)
        )
        jamo = F.concat_ws("", initial, vowel, final)
        mapped = F.coalesce(multi_char_map[char], char)
        return F.when(char.between("가", "힣"), jamo).otherwise(mapped)

    expanded = F.array_join(F.transform(F.split(text, ""), decompose_char), "")
    expanded = F.when(text.rlike(f"[가-힣{''.join(multi_char)}]"), expanded).otherwise(
        text
    )
    return F.translate(expanded, "".join(single_char), "".join(single_char.values()))


@cache
def fold(column: str) -> Column:
    """Normalize a name or title for comparison: decompose, strip accents and lowercase.

    Whitespace and punctuation are preserved. The result is a plain string, which is several times
    faster to hash, sort and use as streaming state than a string with an ICU collation.
    """
    name = F.col(column)
    decomposed = _decompose(name)
    is_ascii = F.octet_length(name) == F.length(name)
    return F.lower(
        F.when(is_ascii, name).otherwise(
            F.regexp_replace(decomposed, ACCENT_PATTERN, "")
        )
    )


def fold_all_marks(column: str) -> Column:
    """Apply ``fold`` and strip all remaining combining marks, for fuzzy name matching."""
    return F.regexp_replace(
        fold(column), rf"(?=\P{{ASCII}}){_build_combining_mark_pattern()}", ""
    )


def concat_sorted_names(name: Column, order: Column) -> Column:
    """Aggregate a group's names into one string, sorted by ``order`` and then by byte order."""
    entries = F.sort_array(
        F.collect_list(F.struct(order.alias("order"), name.alias("name")))
    )
    return F.array_join(entries["name"], NAME_SEPARATOR)
