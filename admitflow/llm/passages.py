"""Removing passages that repeat anywhere in a corpus, with suffix automata of reference shards.

A suffix automaton knows every word sequence of the texts it was built from, and how
often each occurs. Streaming a text through it gives the matching statistics: for each
word, the longest sequence ending there that also occurs elsewhere. Words in a match
of ``window`` words or more go.

One automaton of a whole corpus would fit nowhere, so the corpus is dealt to shards
such that equal windows always meet:

1. Every window has an anchor, the run of ``ANCHOR`` words in it with the smallest hash.
   Neighbouring windows mostly share theirs and form a stretch. Each window lies in
   exactly one stretch.
2. Equal stretches are counted as one. Stretches whose anchor occurs only once can't
   repeat and go no further.
3. A shard holds all stretches of its anchors, is made into an automaton, and its
   stretches are streamed past it.

A frequent anchor, such as the edge of a passage that many documents share, has many
different stretches. Its shard is split, and each part also gets a copy of every window
that it holds once but another part holds too. So no task grows with the most frequent
passage, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.near_duplicates import group_sizes, whole_groups
from admitflow.llm.shingles import hash_words, mix, range_hashes

#: Words of an anchor.
ANCHOR = 8
#: Stretches of one anchor that meet in a part, and stretches of an automaton.
PART, SHARD = 1000, 1000
#: Bytes of text hashed at once, and rows whose results a task holds at once.
BLOCK_BYTES, ROWS = 1 << 20, 500


class SuffixAutomaton:
    """All word sequences of the added texts; ``times[state]`` is how often a state's sequences occur."""

    def __init__(self):
        self.onward: list[dict] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]

    def _state(self, length: int, link: int, onward: dict) -> int:
        self.onward.append(onward)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the sequences that end in ``target`` and are no longer than those of ``state`` with ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(self.length[state] + 1, self.link[target], dict(self.onward[target]))
        self.link[target] = twin
        while state >= 0 and self.onward[state].get(word) == target:
            self.onward[state][word] = twin
            state = self.link[state]
        return twin

    def add(self, words: list[bytes], times: int) -> None:
        last = 0
        for word in words:
            target = self.onward[last].get(word)
            if target is None:
                state, new = last, self._state(self.length[last] + 1, 0, {})
                while state >= 0 and word not in self.onward[state]:
                    self.onward[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.onward[state][word])
                last = new
            else:
                last = self._split(last, word, target)
            self.times[last] += times

    def finish(self) -> None:
        """Count each sequence wherever a longer one ends with it; call it once, after the last text."""
        for state in np.argsort(-np.array(self.length), kind="stable")[:-1].tolist():
            self.times[self.link[state]] += self.times[state]

    def repeated(self, words: list[bytes], window: int) -> tuple[int, int]:
        """First word, and end, of what matches of ``window`` words or more cover in one of the added texts."""
        state = length = end = 0
        first = -1
        for k, word in enumerate(words, 1):
            state, length = self.onward[state][word], length + 1
            while self.times[state] < 2 and state:
                state = self.link[state]
                length = self.length[state]
            if length >= window:
                first, end = (k - window if first < 0 else first), k
        return first, end


def smallest_of_runs(values: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of each ``span`` neighbouring values lies, the first of equals; runs double from step to step."""
    best, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        width += step
    return best


def _stretches(window: int):
    span = window - min(ANCHOR, window) + 1  # anchors that a window has to choose from

    def block(raw: list[bytes]) -> tuple[np.ndarray, ...]:
        starts, words = hash_words(np.frombuffer(b"\n".join(raw) + b"\n", np.uint8))
        per_text = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in raw])), prepend=0)
        if len(words) < window:
            return (np.zeros(0, np.int64),) * 5
        owner = np.repeat(np.arange(len(raw)), per_text)
        n = len(words) - window + 1
        runs = np.arange(len(words) - window + span)
        anchors = mix(range_hashes(words, runs, runs + window - span + 1))
        chosen = smallest_of_runs(anchors, span)
        inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
        new = np.ones(len(inside), bool)
        new[1:] = (chosen[inside[1:]] != chosen[inside[:-1]]) | (np.diff(inside) > 1) | (owner[inside[1:]] != owner[inside[:-1]])
        begin = inside[new]
        end = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] + window if len(inside) else begin
        first = np.cumsum(per_text) - per_text
        content = range_hashes(words, begin, end) if len(begin) else np.zeros(0, np.uint64)
        return owner[begin], begin - first[owner[begin]], end - begin, anchors[chosen[begin]].view(np.int64), content.view(np.int64)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, texts = batch["document"].to_numpy(), batch["text"].tolist()
            low, size, raw = 0, 0, []
            for k, text in enumerate([*texts, None]):
                if raw and (text is None or size > BLOCK_BYTES):
                    owner, start, length, anchor, stretch = block(raw)
                    yield pd.DataFrame({"document": keys[low + owner], "start": start, "length": length, "anchor": anchor, "stretch": stretch})
                    low, size, raw = k, 0, []
                if text is not None:
                    raw.append(text.encode("utf-8", "surrogatepass"))
                    size += len(raw[-1])

    return rows


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            yield batch.iloc[low : low + ROWS]


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of the wanted stretches."""
    for batch in _slices(batches):
        out = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space alone
            out += [(x["anchor"], x["part"], x["parts"], x["stretch"], x["n"], b" ".join(words[x["start"] : x["start"] + x["length"]])) for x in wanted]
        yield pd.DataFrame(out, columns=["anchor", "part", "parts", "stretch", "n", "words"])


def _windows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            out = []
            for anchor, part, n, text in zip(batch["anchor"], batch["part"], batch["n"], batch["words"]):
                words = text.split()
                out += [(anchor, part, n, b" ".join(words[k : k + window])) for k in range(len(words) - window + 1)]
            yield pd.DataFrame(out, columns=["anchor", "part", "n", "words"])

    return rows


def _matches(window: int):
    columns = ["anchor", "part"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, columns):
            ends, low = np.cumsum(group_sizes(frame, columns)), 0
            while low < len(frame):
                high = int(ends[max(np.searchsorted(ends, low + SHARD, "right") - 1, np.searchsorted(ends, low, "right"))])
                shard, low = frame.iloc[low:high], high
                texts, automaton = [x.split() for x in shard["words"]], SuffixAutomaton()
                for words, n in zip(texts, shard["n"]):
                    automaton.add(words, n)
                automaton.finish()
                found = [automaton.repeated(words, window) for words in texts]
                result = pd.DataFrame(found, columns=["low", "high"]).assign(stretch=shard["stretch"].to_numpy())
                yield result[(result["high"] > 0) & ~shard["copied"].to_numpy()]

    return rows


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _slices(batches):
        out = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            words, kept, merged = (text or "").encode("utf-8", "surrogatepass").split(), [], []
            for low, high in sorted((x["low"], x["high"]) for x in spans) if spans is not None else ():
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            done = 0
            for low, high in merged:
                kept += words[done:low]
                done = high
            kept += words[done:]
            out.append((doc_id, len(words), len(words) - len(kept), merged, b" ".join(kept).decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "removed", "kept_text"]).astype({"doc_id": batch["doc_id"].dtype})


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, kept_text`` for every row of ``documents``.

    A word goes if it lies in ``window`` consecutive words of its text that also start
    anywhere else, in the same text or another. All copies of a passage go, and all are
    judged on the texts as given. Words are runs of characters other than space and
    ASCII control white space. ``removed`` lists the ranges of word numbers that went,
    ``kept_text`` holds the other words joined by one space.

    Null and empty texts have no words and give an empty text. Texts shorter than
    ``window`` words stay whole. Rows that repeat each other are copies like any other;
    ids may be null or repeated. An empty table gives no rows. Other columns are not read.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    places = texts.where("text IS NOT NULL").select("document", "text").mapInPandas(
        _stretches(window), "document long, start int, length int, anchor long, stretch long"
    )
    # Any place will do to read a stretch's words; all three columns come from the same row.
    stretches = places.groupBy("stretch", "anchor").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("document", "start", "length")])
    anchors = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("all")).where("all > 1")
    anchors = anchors.select("anchor", F.ceil(F.col("all") / PART).cast("int").alias("parts"))
    wanted = stretches.join(anchors, "anchor").select(
        "document", F.struct("anchor", F.pmod("stretch", "parts").cast("int").alias("part"), "parts", "stretch", "n", "start", "length").alias("wanted")
    )
    sought = texts.join(wanted.groupBy("document").agg(F.collect_list("wanted").alias("wanted")), "document").select("doc_id", "text", "wanted")
    cut = sought.mapInPandas(_cut_out, "anchor long, part int, parts int, stretch long, n long, words binary")

    # Windows that a part of a split anchor holds once and another part holds as well.
    within = cut.where("parts > 1").select("anchor", "part", "n", "words").mapInPandas(_windows(window), "anchor long, part int, n long, words binary")
    within = within.groupBy("anchor", "part", "words").agg(F.sum("n").alias("n"))
    elsewhere = within.groupBy("anchor", "words").agg(F.sum("n").alias("all")).where("all > 1")
    copied = within.where("n = 1").join(elsewhere, ["anchor", "words"]).select("anchor", "part", F.lit(0).cast("long").alias("stretch"), "n", "words", F.lit(True).alias("copied"))

    shards = cut.select("anchor", "part", "stretch", "n", "words", F.lit(False).alias("copied")).unionByName(copied)
    shards = shards.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = shards.mapInPandas(_matches(window), "low int, high int, stretch long")
    spans = places.select("document", "start", "stretch").join(found, "stretch").groupBy("document").agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans")
    )
    judged = texts.join(spans, "document", "left").select("doc_id", "text", "spans")
    return judged.mapInPandas(_remove, "doc_id long, n_words long, n_removed long, removed array<array<int>>, kept_text string")
