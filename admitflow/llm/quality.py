"""Line-first cleaning of documents, with column expressions only.

Every line is judged by itself and removed if it is

- full of signs or menu bars rather than prose,
- all in capitals,
- a short label without a sentence end, as in navigation, or
- a short line with a stock phrase such as a copyright notice.

A document is rejected if too large a part of its words went with those lines,
or if it fails the base rules: too short, or mostly made of repeated word runs.
Measures cover the whole text. A document's words and lines are arrays within
its own row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNS = "[#*$%&|<>]"
WHITE_SPACE = "[ \\t\\n\\x0b\\f\\r]+"
BOILERPLATE = "all rights reserved|privacy policy|terms of (use|service)|cookie|enable javascript|click here|read more|sign up|log in|subscribe|licensed under|released under"
SENTENCE_END = "[.!?:;…。！？]['\")\\]»”’]*\\s*$"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a text without any."""
    return F.filter(F.split(text, WHITE_SPACE), lambda x: x != "")


def words_in_repeated_runs(words: Column) -> Column:
    """Words inside three-word runs that occur at least twice among ``words``.

    Each run becomes one long: its hash with the place in the low bits, as many as
    places need. Sorting longs brings equal runs together at little cost; with
    20,000 words, 49 bits of hash are left to tell runs apart.
    """
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(words) + F.lit(1))).cast("int")) - 1

    def marked(mask: Column) -> Column:
        run = lambda third, k: F.xxhash64(F.get(words, k), F.get(words, k + 1), third)
        longs = F.transform(
            F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda third, k: run(third, k).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(k.cast("long")),
        )
        return _with(F.sort_array(longs), lambda x: places(x, mask))

    def places(runs: Column, mask: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= mask, F.lit(False)) & F.coalesce(x.bitwiseXOR(y) >= 0, F.lit(False))
        repeated = F.filter(runs, lambda x, k: same(x, F.get(runs, k + 1)) | same(x, F.get(runs, k - 1)))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))

    # Runs that start less than three words apart share words.
    covered = lambda at: _sum(F.transform(at, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, k + 1) - x, F.lit(3).cast("long")))))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_with(_with(low_bits, marked), covered))


def _signs(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SIGNS))


def line_passes(line: Column, n_words: Column) -> Column:
    """Whether a line reads as prose; an empty line does no harm and passes."""
    signs = 10 * _signs(line) > n_words
    capitals = (line == F.upper(line)) & (line != F.lower(line)) & (n_words >= 3)
    label = (n_words < 8) & ~line.rlike(SENTENCE_END)
    stock = (n_words < 25) & F.lower(line).rlike(BOILERPLATE)
    return (n_words == 0) | ~(signs | capitals | label | stock)


def clean_documents(documents: DataFrame, most_lost: int = 50, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The documents' columns with measures and a verdict.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed``, ``clean_text`` (the lines that passed) and ``kept``. The
    limits are percentages of a document's words, but for ``least_words``. A null
    text counts as empty, which fails the base rules. Columns of ``documents``
    that carry one of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), words_of(x).alias("words")))

    def summary(rows: Column) -> Column:
        size = lambda x: F.size(x["words"]).cast("long")
        filled = F.transform(F.filter(rows, lambda x: F.size(x["words"]) > 0), lambda x: F.xxhash64(x["line"]))
        good = F.filter(rows, lambda x: line_passes(x["line"], F.size(x["words"])))
        return F.struct(
            _sum(F.transform(rows, size)).alias("words"),
            _sum(F.transform(rows, lambda x: F.length(F.array_join(x["words"], "")).cast("long"))).alias("chars"),
            _with(F.flatten(F.transform(rows, lambda x: x["words"])), words_in_repeated_runs).alias("in_runs"),
            _with(filled, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("repeated_lines"),
            _with(good, lambda x: F.struct(
                _sum(F.transform(x, size)).alias("words"), F.array_join(F.transform(x, lambda y: y["line"]), "\n").alias("text")
            )).alias("good"),
        )

    # As a generated column, the measures are computed once, also if a filter on the verdict follows.
    measured = documents.select("*", F.explode(F.array(_with(lines, summary))).alias("__found"))
    n_words, repeated = F.col("__found.words"), F.col("__found.in_runs")
    base_failed = (n_words < least_words) | (100 * repeated > most_repeated * n_words)
    lost = n_words - F.col("__found.good.words")
    return measured.withColumns({
        "n_words": n_words,
        "word_chars": F.col("__found.chars"),
        "n_symbols": _signs(text).cast("long"),
        "n_dup_lines": F.col("__found.repeated_lines"),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "clean_text": F.col("__found.good.text"),
        "kept": ~base_failed & (100 * lost <= most_lost * n_words),
    }).drop("__found")
