"""Hashed word shingles of texts, computed with numpy over whole batches.

A-Z counts as a-z; words are separated by space, tab, line feed, vertical tab,
form feed and carriage return.  A text of five or more words has every run of
five words as a shingle; a shorter one has its whole word sequence; a text
without words has none.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
GROUP_BYTES = 1_000_000  # texts hashed together

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_CODES[65:91] = _CODES[97:123]
_STEP = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(21).integers(0, 2**62, WORDS).astype(np.uint64) * 2 + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v = v ^ (v >> np.uint64(27))
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _STEP, np.uint64))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = ends - starts
    inside = np.flatnonzero(~space)
    place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = np.take(_CODES, data[inside], mode="clip") * np.take(
        _powers(int(lengths.max())), place, mode="clip"
    )
    return starts, mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    sets: list[np.ndarray] = []
    group: list[bytes] = []
    held = 0
    for text in texts:
        if held and held + len(text or b"") > GROUP_BYTES:
            sets += _group_sets(group)
            group, held = [], 0
        group.append(text or b"")
        held += len(group[-1]) + 1
    return sets + _group_sets(group)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending; for short arrays faster than ``np.unique``."""
    ranked = np.sort(values)
    return ranked[np.concatenate([[True], ranked[1:] != ranked[:-1]])]


def _group_sets(texts: list[bytes]) -> list[np.ndarray]:
    if not texts:
        return []
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, words = _word_hashes(data)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, text_ends)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k, factor in enumerate(_PLACES):
        runs += words[k : k + len(runs)] * factor
    runs = mix(runs)
    sets, a = [], 0
    for b in last.tolist():
        if b - a >= WORDS:
            sets.append(_distinct(runs[a : b - WORDS + 1]))
        elif b > a:
            whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
        a = b
    return sets
