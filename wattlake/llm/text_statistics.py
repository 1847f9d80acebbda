"""Statistics of whole texts as Spark column expressions.

A word is a run of characters other than the six ASCII white-space characters; a
line ends at ``\\n`` and counts if it holds a word. A null text has no words and no
lines. Every statistic is a built-in Spark expression, so texts never leave the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish, as written inside a sentence.
STOP_WORDS = tuple(sorted(set("""
    the of and to in is that for was on are as with by be at from this it
    der die und das den von zu mit sich dem ist im auf nicht ein eine als auch
    de la le les des et en un une du que qui dans pour par sur est pas au
    el los las del se con por su para al es una no
""".split())))
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def lines_of(text: Column) -> Column:
    """The lines of a text that hold a word, in order and unchanged."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(lines, lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)


def occurrences(text: Column, pattern: str) -> Column:
    """How many characters of a text match ``pattern``, a class of ASCII characters."""
    return F.coalesce(F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, "")), F.lit(0)).cast("long")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def with_text_statistics(df: DataFrame, text: str, wanted: Iterable[str]) -> DataFrame:
    """Adds the ``wanted`` statistics of column ``text``; a column of the same name is replaced.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_exclamations``; ``n_stop_words``; ``n_distinct_words``; ``n_lines``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_ended_lines``, lines that end as a
    sentence does; ``n_repeat_words``, words in 3-word windows that occur twice or more in
    the text. All are long, and 0 for a null text.

    The steps are projections of one another: Spark runs them in one pass over the rows,
    and each array is made once per row.
    """
    wanted = list(wanted)
    words, lines, hashes, ordered, starts = (private_name(n) for n in ("words", "lines", "hashes", "ordered", "starts"))
    word = F.col(words)
    statistics = {
        "n_words": lambda: _count(word),
        "word_chars": lambda: F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": lambda: occurrences(F.col(text), SYMBOLS),
        "n_exclamations": lambda: occurrences(F.col(text), "!"),
        "n_stop_words": lambda: _count(F.filter(words, lambda w: w.isin(*STOP_WORDS))),
        "n_distinct_words": lambda: _count(F.array_distinct(words)),
        "n_lines": lambda: _count(F.col(lines)),
        "n_dup_lines": lambda: _count(F.col(lines)) - _count(F.array_distinct(lines)),
        "n_ended_lines": lambda: _count(F.filter(lines, lambda x: F.rlike(x, F.lit(r"[.!?][\x20\x09-\x0D]*$")))),
    }
    columns = {name: statistics[name]() for name in wanted if name != "n_repeat_words"}
    repeats = "n_repeat_words" in wanted
    if repeats:
        windows = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        columns[hashes] = F.transform(windows, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    df = df.withColumns({words: words_of(F.col(text)), lines: lines_of(F.col(text))})
    df = df.withColumns(columns).drop(words, lines)
    if repeats:
        # Few texts repeat a window; only those are sorted, which brings equal windows together.
        df = df.withColumn(ordered, F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))).drop(hashes)
        repeated = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
                            | (x["hash"] == F.get(ordered, i - 1)["hash"]))
        df = df.withColumn(starts, F.sort_array(F.transform(repeated, lambda x: x["start"]))).drop(ordered)
        df = df.withColumn("n_repeat_words", _covered_words(starts)).drop(starts)
    return df


def _covered_words(starts: str) -> Column:
    """Words covered by the 3-word windows that begin at the sorted positions in column ``starts``."""
    reach = F.transform(starts, lambda start, i: F.least(
        F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
    return F.coalesce(F.aggregate(reach, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
