"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the ASCII control white
space (bytes 9 to 13); A to Z count as lower case. A text's set holds its
distinct runs of ``width`` words. A text with fewer words has its whole word
sequence as its only shingle; a text without words, or a null one, has none.

Words are hashed with one pass of prefix sums over the bytes of all texts
rather than a loop over words, so hashing stays near memory speed. Two
different shingles share a 64-bit hash with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed at once; bounds the working arrays of a task.
BLOCK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def hash_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of these bytes begins, and its hash. The last byte must be white space."""
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    return starts, range_hashes(_BYTE[raw], starts, ends)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``, none of them empty; equal runs have equal hashes wherever they lie."""
    up, down = _power_tables(len(values))
    sums = np.cumsum(values * up, dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends - 1] - before) * down[starts])


def _block_shingles(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their counts."""
    starts, words = hash_words(np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8))
    # Words before the end of each text, then words per text.
    limits = np.cumsum([len(t) + 1 for t in texts])
    per_text = np.diff(np.searchsorted(starts, limits), prepend=0)
    owner = np.repeat(np.arange(len(texts)), per_text)
    n_full = np.maximum(per_text - width + 1, 0)
    first = np.cumsum(per_text) - per_text
    grams = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        grams = mix(grams * np.uint64(2 * k + 1)) + words[k : k + len(grams)]
    inside = owner[: len(grams)] == owner[width - 1 : width - 1 + len(grams)]
    full, full_owner = mix(grams[inside]), owner[: len(grams)][inside]
    short = np.flatnonzero((per_text > 0) & (n_full == 0))
    whole = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        has = per_text[short] > k
        whole[has] = mix(whole[has] * np.uint64(2 * k + 3)) + words[first[short[has]] + k]
    values = np.concatenate([full, mix(whole + per_text[short].astype(np.uint64))])
    owners = np.concatenate([full_owner, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.bincount(owners[new], minlength=len(texts))


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of first text, hashes end to end, counts per text) for runs of texts."""
    begin, size, run = 0, 0, []
    for k, text in enumerate(texts):
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if run and size + len(raw) > BLOCK_BYTES:
            yield (begin, *_block_shingles(run, width))
            begin, size, run = k, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield (begin, *_block_shingles(run, width))
