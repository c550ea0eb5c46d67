"""Grouping spelling variants of the words of a corpus.

Comparing every word with every other is out of the question, and so is listing
all strings one edit away over a large alphabet. Letters are therefore hashed to
a few symbols. Words one edit apart are at most one edit apart after that too, so
each reduced word's one-edit neighbourhood is generated in full and joined with
the reduced vocabulary. What meets there is verified on the original strings.

The number of symbols grows with the vocabulary, so that a reduced word stands for
about one word whatever the corpus's size. Letters are dealt to the symbols by how
frequent they are, which keeps the symbols equally common.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir

#: Runs of Latin letters in lower-cased UTF-8: a to z and U+00C0 to U+00FF.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Different words that a task counts before it passes them on.
_HELD = 1 << 19


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: Counter[bytes] = Counter()

    def give() -> pd.DataFrame:
        frame = pd.DataFrame({"word": [w.decode() for w in held], "n": list(held.values())})
        held.clear()
        return frame

    for batch in batches:
        for text in batch["text"]:
            # Lower-casing bytes changes A to Z alone.
            held.update(_RUN.findall(text.encode("utf-8", "surrogatepass").lower()))
            if len(held) > _HELD:
                yield give()
    if held:
        yield give()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: the runs of Latin letters in all whole texts, A to Z as lower case, and how often each occurs."""
    runs = documents.select("text").where("text IS NOT NULL").mapInPandas(_count_runs, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n"))


def letter_symbols(letters: dict[str, int], symbols: int) -> dict[str, str]:
    """Deal letters to symbols, the most frequent first, each to the symbol that is least common so far."""
    load, dealt = [0] * symbols, {}
    for letter in sorted(letters, key=lambda x: (-letters[x], x)):
        symbol = load.index(min(load))
        load[symbol] += letters[letter]
        dealt[letter] = chr(ord("a") + symbol)
    return dealt


def reduced_neighbours(reduced: str, symbols: int) -> set[str]:
    """The reduced words one edit away, each pair of words from one side.

    Deletions find the words that are a letter shorter, which makes insertions
    needless; replacements go to later symbols, which find the earlier ones.
    """
    alphabet = [chr(ord("a") + k) for k in range(symbols)]
    found = {reduced[:i] + reduced[i + 1 :] for i in range(len(reduced))}
    found.update(reduced[:i] + s + reduced[i + 1 :] for i, own in enumerate(reduced) for s in alphabet if s > own)
    return found


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, b``: every pair of different words of ``words(word)`` one inserted, deleted or replaced code point apart, once."""
    size = words.agg(F.count("word").alias("n"), F.avg(F.length("word")).alias("length")).first()
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").groupBy("letter").count()
    counts = {r["letter"]: r["count"] for r in letters.collect()}  # one row a letter of the alphabet
    symbols = max(2, min(20, math.ceil((size["n"] or 1) ** (1 / max(size["length"] or 1, 4)))))
    dealt = str.maketrans(letter_symbols(counts, symbols))
    hashed = lambda text: xxhash.xxh64_intdigest(text) - (1 << 63)

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": [hashed(w.translate(dealt)) for w in batch["word"]], "b": batch["word"]})

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                keys, sources, same = [], [], []
                for word in batch["word"].iloc[first : first + 2000]:
                    reduced = word.translate(dealt)
                    near = reduced_neighbours(reduced, symbols)
                    keys += [hashed(reduced), *map(hashed, near)]
                    sources += [word] * (1 + len(near))
                    same += [True] + [False] * len(near)
                yield pd.DataFrame({"key": keys, "a": sources, "same": same})

    left = words.select("word").mapInPandas(around, "key long, a string, same boolean")
    right = words.select("word").mapInPandas(own, "key long, b string")
    near = (~F.col("same") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right, "key").where(near).select("a", "b")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_seen: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the corpus.

    Words are the runs of Latin letters with at least ``least_letters`` letters
    that occur ``least_seen`` times. ``form`` is the most frequent word one edit
    away (of equals the first in code-point order), if it occurs at least
    ``dominance`` times as often; otherwise it is null. ``root`` follows the forms
    to the last one, and is the word itself without any. ``n_near`` counts the
    words one edit away. Null and empty texts hold no words; an empty table gives
    no rows. Only ``text`` is read, and repeated rows count as often as they stand
    there.
    """
    if dominance < 2:
        raise ValueError("a form must occur at least twice as often, or forms could lead in circles")
    ensure_checkpoint_dir(documents.sparkSession)
    words = word_counts(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_seen)).checkpoint()
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("x")).select("x.*")
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n"),
    ).checkpoint()

    # Each round doubles how far every word has followed its forms. Counts at least double
    # from form to form, so a handful of rounds reaches every root.
    reached = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.select("word", "root")
        if not further.where("moved").limit(1).count():
            break
    return forms.join(reached, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
