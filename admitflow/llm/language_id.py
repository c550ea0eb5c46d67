"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to ``DEPTH`` bytes long, with the
counts of the bytes that followed them. A byte's code length comes from the
longest context: a byte seen there costs -log2(count / (total + kinds)), any
other pays the escape probability kinds / (total + kinds) and is coded in the
next shorter context, down to equal odds. The statistics are frozen after
training. The language that codes a text in the fewest bits is the prediction,
and the score is its posterior probability under equal priors.

The trees are kept as sorted arrays of what was seen, so a model is as large as its
statistics, whatever the number of languages. Texts are scored in blocks: each
distinct sequence of four bytes is looked up once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEPTH = 3
#: A context of full depth seen less often is left to its shorter one, so the tree's depth varies.
LEAST_SEEN = 16
#: Text counted or scored at once, in bytes.
BLOCK = 1 << 22
UNDETERMINED = "und"


@dataclass
class Order:
    """Contexts of one length: code lengths of the bytes seen in them, and of the escape from them.

    Keys are sorted. Their lowest byte is the coded one (``seen`` only), then come the context and the language.
    """

    seen: np.ndarray
    seen_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass
class LanguageModel:
    """The languages and their statistics, from the empty context to the longest."""

    languages: list[str]
    orders: list[Order]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each byte with the three before it, per language; a text begins after spaces."""
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            raw = np.frombuffer(b"".join(b"   " + t.lower().encode("utf-8", "surrogatepass") for t in rows["text"]), np.uint8).astype(np.uint32)
            for low in range(0, len(raw) - DEPTH, BLOCK):
                part = raw[low : low + BLOCK + DEPTH]
                grams = (part[:-3] << 24) | (part[1:-2] << 16) | (part[2:-1] << 8) | part[3:]
                values, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": values.astype(np.int64), "n": counts})


def fit_language_model(labelled: DataFrame, documents_per_language: int = 3000) -> LanguageModel:
    """Train on ``labelled(doc_id, text, lang)``; rows with a null text or lang are left out.

    ``documents_per_language`` bounds the sample: that many documents of each
    language, on average, are picked by a hash of their id and used whole. What
    reaches the driver is the counts of the byte sequences in that sample.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents_per_language / sizes[lang]))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    grams = rows.where(drawn).select("text", "lang").mapInPandas(_count_grams, "lang string, gram long, n long")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return _build(languages, counts)


def _build(languages: list[str], counts: pd.DataFrame) -> LanguageModel:
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float)
    code = counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
    orders = []
    for order in range(DEPTH + 1):
        width = 8 * (order + 1)
        tail, used = gram & ((1 << width) - 1), np.ones(len(gram), bool)
        if order == DEPTH:
            _, row = np.unique(tail >> 8, return_inverse=True)
            used = np.bincount(row, n, 1)[row] >= LEAST_SEEN
        seen, row = np.unique((code << width | tail)[used], return_inverse=True)
        times = np.bincount(row, n[used], len(seen))
        contexts, row = np.unique(seen >> 8, return_inverse=True)
        kinds = np.bincount(row, minlength=len(contexts))
        total = np.bincount(row, times, len(contexts)) + kinds
        orders.append(Order(seen, np.log2(total[row] / times), contexts, np.log2(total / kinds)))
    return LanguageModel(languages, orders)


def _find(known: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, NaN where it is not known."""
    if not len(known):
        return np.full(len(wanted), np.nan)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[place] == wanted, values[place], np.nan)


def _last_byte_bits(model: LanguageModel, language: int, grams: np.ndarray) -> np.ndarray:
    """Code length of the last byte of each gram after the three before it."""
    bits = np.full(len(grams), 8.0)
    for order, level in enumerate(model.orders):
        width = 8 * (order + 1)
        key = language << width | grams & ((1 << width) - 1)
        seen = _find(level.seen, level.seen_bits, key)
        bits = np.where(np.isnan(seen), bits + np.nan_to_num(_find(level.contexts, level.escape_bits, key >> 8)), seen)
    return bits


def code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Bits needed for each text in each language."""
    bits = np.zeros((len(texts), len(model.languages)))
    raw = np.frombuffer(b"".join(b" " * DEPTH + t for t in texts), np.uint8)
    ends = np.cumsum([len(t) + DEPTH for t in texts])
    starts = ends - [len(t) for t in texts]
    for low in range(DEPTH, len(raw), BLOCK):
        high = min(len(raw), low + BLOCK)
        part = raw[low - DEPTH : high].astype(np.uint32)
        grams, row = np.unique((part[:-3] << 24) | (part[1:-2] << 16) | (part[2:-1] << 8) | part[3:], return_inverse=True)
        first, last = np.clip(starts, low, high) - low, np.clip(ends, low, high) - low
        for language in range(len(model.languages)):
            upto = np.concatenate([[0.0], np.cumsum(_last_byte_bits(model, language, grams.astype(np.int64))[row])])
            bits[:, language] += upto[last] - upto[first]
    return bits


def _blocks(texts: list[str | None], wanted: list[int]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The wanted texts in lower case, as many at a time as fill a block; a longer text comes alone."""
    places, block, size = [], [], 0
    for k in wanted:
        text = texts[k].lower().encode("utf-8", "surrogatepass")
        if block and size + len(text) > BLOCK:
            yield places, block
            places, block, size = [], [], 0
        places.append(k)
        block.append(text)
        size += len(text)
    if block:
        yield places, block


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double>`` from the whole text alone, row by row without a shuffle.

    A text that is null or has no letter gives ``und`` with score 0, and so does
    every text if the model has no language. Equal code lengths go to the
    language first in the alphabet. Texts of any length are scored whole, in blocks.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # bounded by the training sample

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            texts = batch.tolist()
            known = [k for k, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
            for some, block in _blocks(texts, known):
                bits = code_lengths(model, block)
                best[some] = bits.argmin(1)
                score[some] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    # Marked non-deterministic so that Spark never runs it once for a filter and again for a column.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents``; other columns are not read."""
    return documents.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def id_remainder(modulus: int) -> Column:
    """crc32 of the decimal doc_id, modulo ``modulus``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
