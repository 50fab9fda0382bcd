"""Word hashes and shingles for whole batches of texts, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters handled at once; bounds a task's memory apart from single longer texts.
CHUNK_CHARS = 400_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``most`` characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word between ASCII spaces, and the number of words of each text."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & before)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = data[starts[0]:]
    begins = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    hashes = np.add.reduceat(_BYTE_VALUES[data] * powers[place], begins)
    ends = np.searchsorted(starts, np.cumsum(sizes))
    return mix(hashes), np.diff(ends, prepend=0)


def shingles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and how many each text has.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    lengths = np.minimum(counts, size)
    per_text = np.where(counts > 0, counts - lengths + 1, 0)
    text_of = np.repeat(np.arange(len(texts)), per_text)
    first = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + np.repeat(ends - counts, per_text)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        has = k < lengths[text_of]
        at = np.minimum(first + k, max(len(words) - 1, 0))
        out = np.where(has, mix(out * _BASE + words[at], k), out) if not has.all() else mix(out * _BASE + words[at], k)
    return out, per_text


def occurrences(hashes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Turn multisets into sets: the n-th occurrence of a value in a text gets a hash of its own."""
    text_of = np.repeat(np.arange(len(per_text)), per_text)
    order = np.lexsort((hashes, text_of))
    h, t = hashes[order], text_of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    begin = np.flatnonzero(new)
    nth = np.arange(len(h)) - np.repeat(begin, np.diff(np.append(begin, len(h))))
    out = np.empty_like(hashes)
    out[order] = mix(h + nth.astype(np.uint64) * _BASE)
    return out
