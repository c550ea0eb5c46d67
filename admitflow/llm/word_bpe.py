"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

A text's encoding under byte-pair merges is the only sequence of tokens in
which all neighbours are compatible: merging their joined text yields just the
two of them. So each prefix of a word has one last token. It is found among the
vocabulary's tokens that end there, which an Aho-Corasick automaton reports in
one pass: the one that is compatible with the last token of the prefix before
it. Following these tokens back from the end gives the ids. The work grows
linearly with a word's length, whatever the order of the merges.

The vocabulary is a tokenizers JSON file with a word-end suffix. The file's own
normaliser is used for texts beyond Latin-1; words seen before are looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame

from admitflow.llm.token_ids import byte_of_character

#: Pieces and token pairs that a worker remembers.
CACHED = 500_000
#: Latin-1 bytes whose lower case, word split and white space Python and the normaliser treat alike.
_PLAIN = bytes([*range(9, 14), *range(32, 127), *range(160, 256)])


def _joined(found: list[tuple[str, int, str]]) -> tuple[str, int, str]:
    return " ".join([x[0] for x in found]), sum([x[1] for x in found]), " ".join([x[2] for x in found])


class WordBpe:
    def __init__(self, tokenizer: str):
        import ahocorasick
        from tokenizers import Tokenizer

        content, byte = json.loads(tokenizer), byte_of_character()
        model = content["model"]
        self.suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.text = {k: t for t, k in vocabulary.items()} | {x["id"]: x["content"] for x in content["added_tokens"]}
        self.rank, self.parts, self.merge = {}, {}, {}
        for k, (left, right) in enumerate(model["merges"]):
            made, pair = vocabulary[left + right], (vocabulary[left], vocabulary[right])
            self.merge[pair] = k
            if made not in self.rank:
                self.rank[made], self.parts[made] = k, pair
        # A symbol is a byte, plus 256 where it ends a word.
        self.automaton = ahocorasick.Automaton()
        for token, k in vocabulary.items():
            ends = token.endswith(self.suffix) and len(token) > len(self.suffix)
            symbols = [byte[c] for c in (token[: -len(self.suffix)] if ends else token)]
            symbols[-1] += 256 * ends
            self.automaton.add_word("".join(map(chr, symbols)), (k, len(symbols)))
        self.automaton.make_automaton()
        self.normalizer = Tokenizer.from_str(tokenizer).normalizer
        self.split = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[str, int, str]] = {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens' joined text is merged into just these two.

        Goes back in time over what touched at their border: the last merge is
        undone first. A merge across the border breaks the pair if it came before
        the next merge on either side; of equal merges the one further left is first.
        """
        next_left = next_right = len(self.merge)
        while True:
            across = self.merge.get((left, right))
            if across is not None and across < next_left and across <= next_right:
                return False
            of_left, of_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                next_left, left = of_left, self.parts[left][1]
            else:
                next_right, right = of_right, self.parts[right][0]

    def word_ids(self, word: str) -> list[int]:
        symbols = word.encode("utf-8", "surrogatepass").decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        # The last token of each prefix and its length; -1 where the prefix is empty.
        last, length, pairs = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1), self.pairs
        for end, (token, size) in self.automaton.iter(symbols):
            end += 1
            if length[end]:
                continue
            if end > size:
                pair = (last[end - size], token)
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._compatible(*pair)
                if not fits:
                    continue
            last[end], length[end] = token, size
        ids, end = [], len(symbols)
        while end:
            ids.append(last[end])
            end -= length[end]
        return ids[::-1]

    def _piece(self, piece: str) -> tuple[str, int, str]:
        """Ids joined by spaces, their number, and the decoded text of a run without white space."""
        words = [piece] if piece.isalpha() else self.split.findall(piece)
        if len(words) > 1:
            return _joined([self.pieces.get(word) or self._piece_of(word) for word in words])
        return self._piece_of(words[0]) if words else ("", 0, "")

    def _piece_of(self, word: str) -> tuple[str, int, str]:
        ids = self.word_ids(word)
        found = " ".join(map(str, ids)), len(ids), " ".join([self.text[k] for k in ids])
        if len(word) < 100:
            self.pieces[word] = found
        return found

    def encode(self, text: str | None) -> tuple[str, int, str]:
        """Ids joined by spaces, their number, and the text that decoding them gives."""
        if len(self.pieces) > CACHED or len(self.pairs) > CACHED:
            self.pieces.clear()
            self.pairs.clear()
        found, known = [], self.pieces
        text = text or ""
        spans = self.special_split.split(text) if self.special_split and "<" in text else [text]
        for k, span in enumerate(spans):
            if k % 2:
                found.append((str(self.special[span]), 1, span))
                continue
            try:
                plain = not span.encode("latin-1").translate(None, _PLAIN)
            except UnicodeEncodeError:
                plain = False
            for piece in span.lower().split() if plain else self.normalizer.normalize_str(span).split(" "):
                row = known.get(piece)
                if row is None:
                    row = self._piece(piece)
                    if len(piece) < 100:
                        known[piece] = row
                if row[1]:
                    found.append(row)
        return _joined(found)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` digests of every document.

    ``ids_sha256`` is taken over the decimal ids joined by single spaces,
    ``decoded_sha256`` over the UTF-8 text that decoding the ids gives. A null or
    empty text has no ids. Every row counts by itself; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file of fixed size

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        bpe = WordBpe(shared.value)
        digest = lambda x: hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = [(n, digest(ids), digest(decoded)) for ids, n, decoded in map(bpe.encode, batch["text"])]
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=batch["doc_id"])

    return documents.select("doc_id", "text").mapInPandas(rows, "n_tokens long, ids_sha256 string, decoded_sha256 string, doc_id long").select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
