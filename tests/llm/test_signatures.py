"""Bitmap signatures never rule out a pair of sets that is linked, whatever their sizes."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from lendspark.llm.ngram_join import _bitmap, _possible_partners, _shared


@pytest.mark.parametrize("similarity", [Fraction(8, 10), Fraction(9, 10), Fraction(3, 10)])
def test_linked_sets_of_different_widths_stay_possible_partners(similarity):
    rng = np.random.default_rng(5)
    sets = []
    for size in (3, 900, 1000, 1024, 1100, 2040, 2300, 5000):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        for kept in (1.0, 0.97, 0.9, 0.82, 0.5):
            new = rng.integers(0, 2**63, size // 20, dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[:max(1, int(size * kept))], new])))
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    found = {(i, int(j)) for i, near in _possible_partners(sizes, [_bitmap(s) for s in sets], similarity)
             for j in near}
    linked = {(i, j) for i in range(len(sets)) for j in range(i)
              if (both := _shared(sets[j], sets[i])) >= similarity * int(sizes[i] + sizes[j] - both)}
    assert linked and linked <= found
    if similarity >= Fraction(8, 10):
        assert len(found) < len(sets) * (len(sets) - 1) // 4
