"""Toxicity scores that see through disguised spelling.

Disguise is treated as a noisy channel. A word with digits or signs among its
letters, with letters repeated, or spaced out letter by letter becomes a lattice
of the letters that each character may stand for; Viterbi decoding picks the
reading that a character trigram model of the corpus finds likeliest. Words with
a doubled letter count both as they are and as decoded. A run of letters spaced
out is decoded once, with word breaks wherever the model finds them likely, and
searched for the scored words from each of its letters on. Other plain words pass
as they are.

The restored words are then scored: a logistic model over whole words and word
beginnings that are more common in toxic than in clean labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Added cost, in nats, of reading a sign as a letter and of dropping a repeated letter.
SIGN_COST, DROP_COST = 0.5, 0.5
#: Characters decoded at once; longer words are decoded piece by piece.
DECODED = 24
#: Words that a worker remembers.
CACHED = 500_000

_SPACED = re.compile(r"(?<!\S)[\w@$!|+*](?:[ .*_-][\w@$!|+*]){3,}(?=[.,;:!?\"')]*(?!\S))")
_DISGUISED = re.compile(r"(?=.*[^\W\d_])[\w@$!|+*]+")
_REPEATED = re.compile(r"(.)\1\1+")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_EDGE = ".,;:!?\"'()[]{}«»“”…"


class CharacterModel:
    """Letter trigram costs of words, in nats; unseen ones pay as if seen a tenth of a time."""

    def __init__(self, trigrams: dict[str, int]):
        pairs: Counter[str] = Counter()
        for gram, n in trigrams.items():
            pairs[gram[:2]] += n
        self.known = {g: -math.log(n / (pairs[g[:2]] + 3)) for g, n in trigrams.items()}
        self.unseen = {p: -math.log(0.1 / (n + 3)) for p, n in pairs.items()}

    def cost(self, gram: str) -> float:
        return self.known.get(gram) or self.unseen.get(gram[:2], 4.0)

    def restore(self, word: str, breaks: bool = False) -> str:
        """The likeliest reading of a disguised word; a state is the last two letters.

        With ``breaks``, the letters may belong to several words; the reading has no mark between them.
        """
        best = {"^^": (0.0, "")}
        for k, sign in enumerate(word):
            letters, step = LOOKALIKES.get(sign, sign), SIGN_COST if sign in LOOKALIKES else 0.0
            after: dict[str, tuple[float, str]] = {}
            for state, (cost, text) in best.items():
                ways = [(state[1] + c, cost + step + self.cost(state + c), text + c) for c in letters]
                if k and breaks:
                    end = cost + step + self.cost(state + "$")
                    ways += [("^" + c, end + self.cost("^^" + c), text + c) for c in letters]
                if k and sign == word[k - 1]:
                    ways.append((state, cost + DROP_COST, text))
                for to, total, read in ways:
                    if to not in after or total < after[to][0]:
                        after[to] = (total, read)
            best = after
        return min((cost + self.cost(state + "$"), text) for state, (cost, text) in best.items())[1]


def restored_word(piece: str, letters: CharacterModel) -> str:
    """The reading of a disguised word, whatever its length; other words as they are."""
    word = piece.strip(_EDGE)
    # No word has three equal letters in a row, so decoding sees two of them.
    short = _REPEATED.sub(r"\1\1", word)
    if short == word if word.isalpha() else not _DISGUISED.fullmatch(word):
        return word
    return "".join([letters.restore(short[k : k + DECODED]) for k in range(0, len(short), DECODED)])


def readings(piece: str, letters: CharacterModel) -> set[str]:
    """What a word may say: its restored form and, if plain with a doubled letter, also what decoding makes of it."""
    word = restored_word(piece, letters)
    if word != piece.strip(_EDGE) or not word.isalpha() or not _DOUBLED.search(word):
        return {word}
    return {word, "".join([letters.restore(word[k : k + DECODED]) for k in range(0, len(word), DECODED)])}


def pieces(text: str | None) -> tuple[set[str], set[str]]:
    """The distinct lower-case words of a text, and its runs of single letters spaced out, joined."""
    runs: set[str] = set()

    def join(run: re.Match) -> str:
        word = run[0][::2]
        if not any(map(str.isalpha, word)):
            return word
        runs.add(word)
        return " "

    return set(_SPACED.sub(join, (text or "").lower()).split()), runs


def run_readings(run: str, letters: CharacterModel) -> set[str]:
    """What letters spaced out may say, words unparted: as they are if plain, and as decoded if disguised or doubled."""
    short = _REPEATED.sub(r"\1\1", run)
    plain = {short} if short.isalpha() else set()
    if plain and not _DOUBLED.search(short):
        return plain
    return plain | {"".join([letters.restore(short[k : k + DECODED], breaks=True) for k in range(0, len(short), DECODED)])}


def word_features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings of four to six letters."""
    return [f"{word}$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)] if len(word) > 2 else []


@dataclass
class ToxicityModel:
    letters: CharacterModel
    weights: dict[str, float]
    bias: float


class _Features:
    """Features of whole texts out of a given set; each word is restored once per worker.

    Without a set, all features count but those of letters spaced out, whose word breaks are unknown.
    """

    def __init__(self, letters: CharacterModel, wanted: dict[str, object] | None):
        self.letters, self.wanted, self.words = letters, wanted, {}

    def of(self, text: str | None) -> set[str]:
        if len(self.words) > CACHED:
            self.words.clear()
        found: set[str] = set()
        words, runs = pieces(text)
        for piece in words:
            features = self.words.get(piece)
            if features is None:
                features = [x for word in readings(piece, self.letters) for x in word_features(word)]
                if self.wanted is not None:
                    features = [x for x in features if x in self.wanted]
                self.words[piece] = features = tuple(features)
            if features:
                found.update(features)
        if self.wanted:
            for run in runs:
                for word in run_readings(run, self.letters):
                    for k in range(len(word) - 2):
                        found.update([x for end in range(k + 3, min(len(word), k + DECODED) + 1) if (x := f"{word[k:end]}$") in self.wanted])
                        found.update([x for n in (4, 5, 6) if (x := word[k : k + n]) in self.wanted])
        return found


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Letter trigrams over the distinct plain words of the whole corpus, however its rows are dealt to tasks.

    Only letters below code point 592 (Latin) count, which bounds the table.
    """

    def plain_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: set[str] = set()
            for text in batch["text"]:
                words.update((text or "").lower().split())
            stripped = {word.strip(_EDGE) for word in words}
            yield pd.DataFrame({"word": [w for w in stripped if w.isalpha() and w < "ɐ" and not _REPEATED.search(w)]}, dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"]:
                marked = f"^^{word}$"
                total.update([marked[k : k + 3] for k in range(len(word) + 1)])
        latin = {g: n for g, n in total.items() if max(g) < "ɐ"}
        yield pd.DataFrame({"gram": list(latin), "n": list(latin.values())}, columns=["gram", "n"]).astype({"gram": object, "n": "int64"})

    words = documents.select("text").mapInPandas(plain_words, "word string").distinct()
    grams = words.mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return CharacterModel({r["gram"]: r["n"] for r in grams.orderBy("gram").collect()})


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Learn from the documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    ``max_documents`` bounds the labelled sample (on average; picked by a hash of
    the id and used whole), and with it what reaches the driver. Each label has half
    of it, so rare toxic documents are all kept, and the regression weights the
    sample back to the labels' true shares. Null labels are ignored; a document
    labelled both ways counts as toxic.
    """
    letters = fit_character_model(documents)
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = (min(1.0, max_documents / 2 / max(1, sizes.get(k, 0))) for k in (0, 1))
    share = F.when(F.col("toxic") > 0, toxic).otherwise(clean)
    marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 20)) < share * (1 << 20))
    sample = documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, by_label = _Features(letters, None), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                by_label[int(toxic > 0)].update(known.of(text))
        for k, counts in enumerate(by_label):
            yield pd.DataFrame({"feature": list(counts), "toxic": np.int64(k), "n": list(counts.values())}, columns=["feature", "toxic", "n"]).astype({"feature": object, "toxic": "int64", "n": "int64"})

    counts = sample.mapInPandas(count, "feature string, toxic long, n long")
    scaled = F.col("n") / F.when(F.col("toxic") > 0, toxic).otherwise(clean)
    sums = counts.groupBy("feature").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(scaled * F.col("toxic")).alias("in_toxic"), F.sum(scaled).alias("in_all"))
    wanted = {r["feature"]: k for k, r in enumerate(sums.where("toxic >= 5 AND 2 * in_toxic > in_all").orderBy("feature").collect())}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Features(letters, wanted)
        for batch in batches:
            yield pd.DataFrame({"toxic": (batch["toxic"] > 0).astype("int64"), "features": [sorted(wanted[x] for x in known.of(t)) for t in batch["text"]]})

    rows = sample.mapInPandas(present, "toxic long, features array<int>").toPandas()
    rows = rows.sort_values(["toxic", "features"], key=lambda c: c.map(str), ignore_index=True)  # sums do not depend on the order of tasks
    target = rows["toxic"].to_numpy(float)
    weights, bias = _logistic(rows["features"].tolist(), target, np.where(target > 0, 1 / toxic, 1 / clean), len(wanted))
    return ToxicityModel(letters, {x: float(weights[k]) for x, k in wanted.items() if weights[k] > 0}, bias)


def _logistic(rows: list, target: np.ndarray, importance: np.ndarray, n_features: int, penalty: float = 1e-5, steps: int = 2000) -> tuple[np.ndarray, float]:
    """Penalised logistic regression on weighted sets of features by gradient steps with momentum."""
    if not len(target):
        return np.zeros(n_features), -4.0
    importance = importance / importance.sum()
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    column = np.concatenate([np.asarray(x, np.int64) for x in rows])
    weights, bias, speed, bias_speed = np.zeros(n_features), 0.0, np.zeros(n_features), 0.0
    scale = np.sqrt(np.bincount(column, importance[row], n_features) + 1e-4)
    for _ in range(steps):
        odds = np.clip(bias + np.bincount(row, weights[column], len(target)), -30, 30)
        error = (1 / (1 + np.exp(-odds)) - target) * importance
        slope = np.bincount(column, error[row], n_features) + penalty * weights
        speed, bias_speed = 0.9 * speed - 0.2 * slope / scale, 0.9 * bias_speed - 0.5 * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from its whole text alone; null and empty texts get the score of no evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the alphabet and the labelled sample

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = _Features(model.letters, model.weights)
        for batch in batches:
            odds = np.array([model.bias + sum(model.weights[x] for x in known.of(t)) for t in batch["text"]], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))})

    return documents.select("doc_id", "text").mapInPandas(rows, "doc_id long, score double")
