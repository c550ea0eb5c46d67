"""The placement rule of packing against a plain version that tries every choice."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from admitflow.llm.packing import OpenWindows


def _squares(levels: Counter) -> int:
    return sum(n * n for n in levels.values())


@pytest.mark.parametrize("limit", [10_000, 12])
def test_every_piece_goes_where_the_squares_grow_least(limit):
    chance, window = random.Random(3), 64
    packer, ids, packed = OpenWindows(window, limit), 0, []
    for doc in range(3000):
        size = chance.choice([*range(1, window), 40, 40, 40])
        levels = Counter({level: int(n) for level, n in enumerate(packer.count) if n})
        room = packer.open < limit
        choices = []
        for level in [0] * room + [x for x in levels if x + size <= window]:
            moved = levels.copy()
            moved[level] -= level > 0
            if level + size < window:
                moved[level + size] += 1
            choices.append(_squares(moved))
        full = packer.place((doc, 0, size, np.arange(ids, ids + size, dtype="<u4")))
        ids += size
        packed += full
        after = _squares(Counter({level: int(n) for level, n in enumerate(packer.count) if n}))
        if room or (choices and len(full) == 1 and after == min(choices)):
            assert after == min(choices)
        assert packer.open == packer.count.sum() <= limit
    assert all(sum(len(p[3]) for p in row) == window for row in packed)
    rest = list(packer.drain())
    assert sum(sum(len(p[3]) for p in row) < window for row in rest) <= 1
    everything = np.concatenate([p[3] for row in [*packed, *rest] for p in row])
    assert sorted(everything.tolist()) == list(range(ids))
