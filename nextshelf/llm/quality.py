"""Text quality rules: thresholds on count ratios, compiled into a single projection.

All rules use built-in expressions over the row's own text, so there is no shuffle and no Python
runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.llm.frames import WORD_PATTERN, to_valid_utf8, with_struct_fields

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\x20\x09-\x0D\p{M}]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words per language. Texts are matched against the union of all lists.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec à",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring ``low <= count / per <= high``. Without ``per``, the raw count is checked.

    ``count`` and ``per`` name fields of ``text_counts``. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text with these counts fails the rule."""
        count = counts[self.count]
        denominator = counts[self.per] if self.per else F.lit(1)
        below_min = F.lit(False) if self.low is None else count < denominator * self.low
        above_max = (
            F.lit(False) if self.high is None else count > denominator * self.high
        )
        return below_min | above_max


# Minimum requirements for any training text.
BASE_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", high=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("few_letters", "n_non_letters", "word_chars", high=0.4),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add the fields of ``text_counts``, the names of the ``failed_rules``, and a ``kept`` flag.

    Only ``text`` is read, in full. Rows are evaluated independently, so duplicate rows get the same
    result and empty input gives empty output. A null or blank text has all counts 0 and fails the
    minimum length. Thresholds are inclusive. Existing columns with an output name are
    overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        failed_rules = F.array_compact(F.array(*rule_names).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, _evaluate_once(text_counts(to_valid_utf8(), stop_words), evaluate_rules)
    )


def text_counts(text: Column, stop_words: Iterable[str] | None = None) -> Column:
    """Return a struct of word, character and line counts for a non-null text.

    Words are separated by ASCII whitespace, and lines without a word are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by
    a repeated word trigram, including its first occurrence.
    """
    stop_list = sorted(
        set(" ".join(STOP_WORDS.values()).split() if stop_words is None else stop_words)
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_non_letters": count_matches(NON_LETTER_PATTERN),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(stop_list))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            [value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return _evaluate_once(tokenized, build_counts)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, avoiding quadratic cost."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        starts = F.filter(sorted_trigrams, is_repeated)["start"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, _evaluate_once(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
