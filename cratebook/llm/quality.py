"""Threshold-based document quality rules, compiled into a single projection of built-in functions.

The metrics follow those of Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.llm.expressions import WORD_PATTERN, between, indices, let, text_or_empty
from cratebook.llm.stop_words import LANGUAGES, STOP_WORDS

_NGRAM_SIZE = 3
_POSITION_MASK = 2**31 - 1
_STOP_WORD_FORMS = [
    word + punctuation for word in STOP_WORDS for punctuation in ("", ",", ".")
]
_MAX_STOP_WORD_BYTES = max(len(form.encode()) for form in _STOP_WORD_FORMS)


@dataclass(frozen=True)
class QualityRule:
    """Bounds on the count named by ``measure``, optionally divided by the count named by ``per``.

    Bounds are inclusive. The rule also passes if the value is null or the denominator is zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.measure], counts[self.per] if self.per else F.lit(1)
        )
        return F.coalesce(~value.between(self.least, self.most), F.lit(False))


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPEATED_WORDS = QualityRule(
    "repeated_words", "n_repeat_words", per="n_words", most=0.5
)
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", least=0.8),
    QualityRule("capitals", "n_capital_words", per="n_words", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.05),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _find_duplicate_values(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the array and return the values that match an adjacent value under ``are_equal``."""

    def select_duplicates(sorted_values: Column) -> Column:
        match_indices = F.filter(
            between(F.lit(1), F.size(sorted_values)),
            lambda i: are_equal(sorted_values[i - 1], sorted_values[i]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(match_indices, lambda i: F.array(i - 1, i)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_values[i])

    return let(F.sort_array(values), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Each trigram's hash and position are packed into one long, which sorts several times faster
    than a string. Only trigrams with duplicate hashes are then compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def pack_key(start: Column) -> Column:
        return F.xxhash64(*ngram_at(start)).bitwiseAND(~_POSITION_MASK) + start

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(_POSITION_MASK)
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    packed_keys = F.transform(indices(F.size(words) - _NGRAM_SIZE + 1), pack_key)
    candidates = _find_duplicate_values(
        packed_keys, lambda a, b: a.bitwiseXOR(b).bitwiseAND(~_POSITION_MASK) == 0
    )
    repeated = _find_duplicate_values(
        F.transform(candidates, resolve_ngram), lambda a, b: a["phrase"] == b["phrase"]
    )
    positions = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_text_counts(text: Column, has_stop_list: Column) -> Column:
    def count_matching_lines(lines: Column, pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def is_stop_word(word: Column) -> Column:
        return (F.octet_length(word) <= _MAX_STOP_WORD_BYTES) & F.lower(word).isin(
            _STOP_WORD_FORMS
        )

    def build_counts(padded_text: Column, words: Column, lines: Column) -> Column:
        def count_matching_words(pattern: str) -> Column:
            return F.regexp_count(padded_text, F.lit(f" {pattern}(?= )"))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": F.size(words) - count_matching_words(r"[^ \p{L}]++"),
            "n_capital_words": count_matching_words(r"[^ \p{L}]*+\p{Lu}[^ \p{Ll}]*+"),
            "n_stop_words": F.when(
                has_stop_list, F.size(F.filter(words, is_stop_word))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching_lines(lines, r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(padded_text: Column) -> Column:
        all_words = F.array_remove(F.split(padded_text, " "), "")
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda x: build_counts(padded_text, words, x)
            ),
        )

    return let(
        F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), r"[\x09-\x0D]", " "),
        split_and_count,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    language = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    has_stop_list = F.coalesce(language.isin(*LANGUAGES), F.lit(True))

    def add_failed_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        return counts.withField(
            "failed_rules", F.array_compact(failed_rules).cast("array<string>")
        )

    return let(_compute_text_counts(text_or_empty(), has_stop_list), add_failed_rules)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``failed_rules`` and ``kept`` for each input row.

    Rows are evaluated independently, so null and duplicate ids pass through. Null text is treated
    as empty, and blank lines are not counted. If ``lang`` has no stop word list, ``n_stop_words``
    is null and its rule passes. Rows with a null ``lang`` are checked against all lists combined.
    """
    evaluated_df = docs.select("doc_id", _evaluate_rules(docs, rules).alias("verdict"))
    return evaluated_df.select(
        "doc_id", "verdict.*", (F.size("verdict.failed_rules") == 0).alias("kept")
    )


def filter_passing_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all input columns."""
    return docs.filter(F.size(_evaluate_rules(docs, rules)["failed_rules"]) == 0)
