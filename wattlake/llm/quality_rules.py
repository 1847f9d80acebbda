"""Document quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds a ratio of two text statistics. The whole table becomes one boolean
expression, so a corpus is judged in a single pass without user-defined functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import settled
from wattlake.llm.text_statistics import STOP_WORD_LANGUAGES, with_text_statistics


@dataclass(frozen=True)
class RatioRule:
    """``least <= part / whole <= most``; a text with ``whole`` = 0 passes.

    Above ``even_to``, the least ``part`` grows with the square root of ``whole`` only. If ``languages`` are
    named, texts known to be in another language pass.
    """

    part: str
    whole: str
    least: float = 0.0
    most: float = float("inf")
    even_to: float = float("inf")
    languages: tuple[str, ...] = ()

    def holds(self, lang: Column | None = None) -> Column:
        part, whole = F.col(self.part), F.col(self.whole)
        counted = whole if self.even_to == float("inf") else F.least(whole.cast("double"), F.sqrt(whole * self.even_to))
        held = (part >= self.least * counted) & ((whole == 0) | (part <= self.most * whole))
        if lang is None or not self.languages:
            return held
        code = F.regexp_extract(F.lower(lang), "^[a-z]+", 0)
        return held | F.coalesce((code != "") & ~code.isin("und", *self.languages), F.lit(False))


# A text is kept if it is long enough, repeats itself little and satisfies every rule.
RULES = (
    RatioRule("word_chars", "n_words", least=2.5, most=12),
    RatioRule("n_symbols", "n_words", most=0.1),
    RatioRule("n_exclamations", "n_words", most=0.2),
    RatioRule("n_stop_words", "n_words", least=0.03, languages=STOP_WORD_LANGUAGES),
    RatioRule("n_distinct_words", "n_words", least=0.05, even_to=10_000),  # vocabulary grows more slowly than text
    RatioRule("n_dup_lines", "n_lines", most=0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[RatioRule] = RULES,
                  lang: str | None = None) -> DataFrame:
    """Adds the base statistics, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEAT_PERCENT`` of their words in repeated 3-word windows; ``kept`` is true if
    that is false and all ``rules`` hold. Column ``lang`` may hold language codes; a text without one
    has to satisfy the rules of all languages. A null or empty text has no words and fails.
    Rows are neither joined nor shuffled: repeated rows are judged alike, other columns
    stay, and input columns named like an output are replaced.
    """
    needed = set(BASE_STATISTICS) | {s for r in rules for s in (r.part, r.whole)}
    judged = with_text_statistics(docs, text, sorted(needed))
    passed = F.lit(True)
    for rule in rules:
        passed = passed & rule.holds(None if lang is None else F.col(lang))
    judged = judged.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    judged = judged.withColumn("kept", settled(~F.col("base_failed") & passed))
    return judged.drop(*(needed - set(BASE_STATISTICS)))
