"""Sets of hashed word shingles, computed for a block of texts at a time."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: blank, and tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: A to Z in lower case, every other byte as it is.
_LOWER = np.arange(256, dtype="u8")
_LOWER[65:91] += 32
#: Random odd factors for the places of a word's bytes.
_FACTORS = np.random.default_rng(5).integers(0, 2**63, 65536, dtype="u8") * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash with A to Z in lower case."""
    visible = np.flatnonzero(~_SPACE[data])
    if not len(visible):
        return visible, np.zeros(0, "u8")
    first = np.flatnonzero(np.diff(visible, prepend=-2) > 1)
    starts = visible[first]
    place = visible - np.repeat(starts, np.diff(first, append=len(visible)))
    factors = _FACTORS[place & 0xFFFF] + (place >> 16).astype("u8") * np.uint64(2)
    return starts, mix(np.add.reduceat((_LOWER[data[visible]] + np.uint64(1)) * factors, first))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `width` words.

    A text of fewer words is one run as a whole; one without words has none.
    """
    encoded = [text.encode() for text in texts]
    ends = np.cumsum([len(e) + 1 for e in encoded])
    starts, words = _word_hashes(np.frombuffer(b" ".join([*encoded, b""]), "u1"))
    bounds = np.searchsorted(starts, np.concatenate([[0], ends])).tolist()
    runs = words[: max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        runs = runs * _STEP + words[i : i + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.array([b - a] if b > a else [], "u8")
            for word in words[a:b]:
                whole = mix(whole * _STEP + word)
            sets.append(whole)
    return sets
