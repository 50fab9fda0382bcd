"""Finding periodic runs of words: passages that repeat the same words three times or more in a row.

Every run of period q holds a block of 2^k words, at a multiple of 2^k, that comes
again exactly q words later, with k chosen so that 2^k <= q < 2^(k+1).  So each block
asks for its occurrences in the window of 2^k starts that begins 2^k words after it.
The suffix array holds all occurrences of a block side by side, and a wavelet tree
over it gives the next one from any place on (range successor).  Three or more
occurrences in such a window form an arithmetic progression, as the block itself is
periodic; then only two members can be the run's period, those that line up the ends
of the stretches with the progression's step.  Every candidate is extended both ways,
which shows whether it is a run.

Many texts are searched at once.  A word that occurs only there stands between them,
so no match crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from weft.llm.tables import small_batches
from weft.llm.words import chunks, mix

#: Shortest run, in words.
MIN_LENGTH = 24

#: A run holds its period this often at least; the search relies on three.
REPEATS = 3


class RangeSuccessor:
    """A wavelet tree over a permutation: the smallest value from ``least`` on among the places ``lo`` to ``hi``."""

    def __init__(self, values: np.ndarray):
        self.none = len(values)
        self.levels = []
        for bit in reversed(range(self.none.bit_length())):
            low = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate(([0], np.cumsum(low))).astype(np.int32)))
            values = np.concatenate((values[low], values[~low]))

    def __call__(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        least = np.minimum(least, self.none)
        below, a, b = np.zeros(len(lo), np.int64), lo, hi
        for bit, zeros in self.levels:
            one = (least >> bit) & 1 == 1
            za, zb = zeros[a], zeros[b]
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = below < hi - lo
        left, a, b, value = np.where(found, below, 0), lo, hi, np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            one = left >= zb - za
            left = left - np.where(one, zb - za, 0)
            value += np.where(one, 1 << bit, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, self.none)


class Suffixes:
    """Suffix array by prefix doubling, with the ranks of all blocks of 2^k words on the way."""

    def __init__(self, codes: np.ndarray):
        self.ranks = []
        key, step = codes.astype(np.int64), 1
        while True:
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([True], np.diff(key[order]) != 0))
            rank = np.empty(len(key), np.int32)
            rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
            self.ranks.append(rank)
            if new.all():
                self.order = order
                return
            key = rank.astype(np.int64) * len(codes)
            key[:-step] += rank[step:]
            step *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words from ``a`` on that equal those from ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words up to ``a`` that equal those up to ``b``, both exclusive; ``a`` comes first."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            at = a - length - (1 << k)
            same = (at >= 0) & (self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(at, 0) + b - a])
            length += same.astype(np.int64) << k
        return length


def _least_block(min_length: int) -> int:
    """log2 of the blocks that find all periods below their own length in runs of ``min_length``."""
    return max((min_length + 2) // 3, 1).bit_length() - 1


def runs(codes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs ``(start, end, period)`` in a sequence of word codes whose last one occurs once, by start and period."""
    suffixes = Suffixes(codes)
    successor = RangeSuccessor(suffixes.order)
    places, periods = [], []
    for k in range(_least_block(min_length), len(suffixes.ranks)):
        size, rank = 1 << k, suffixes.ranks[k]
        s = np.arange(0, len(codes), size)
        lo = rank[s].astype(np.int64)
        hi = lo + np.bincount(rank, minlength=len(codes))[lo]
        s, lo, hi = s[hi - lo > 1], lo[hi - lo > 1], hi[hi - lo > 1]
        if k == _least_block(min_length):
            near = successor(lo, hi, s + 1)
            inside = near < np.minimum(s + size, len(codes))
            places.append(s[inside])
            periods.append((near - s)[inside])
        at = s + size - 1
        occurrences = []
        for _ in range(3):
            at = successor(lo, hi, at + 1)
            inside = at < np.minimum(s + 2 * size, len(codes))
            s, lo, hi, at = s[inside], lo[inside], hi[inside], at[inside]
            occurrences = [o[inside] for o in occurrences] + [at]
            places.append(s)
            periods.append(at - s)
        first, step = occurrences[0], occurrences[1] - occurrences[0]
        for extent, way in ((suffixes.common_after, 1), (suffixes.common_before, -1)):
            places.append(s)
            periods.append(first - s + way * (extent(first, first + step) - extent(s, s + step)))
    if not places:
        return np.empty((0, 3), np.int64)
    s, q = np.concatenate(places), np.concatenate(periods)
    s, q = s[q > 0], q[q > 0]
    s, q = s[s + q < len(codes)], q[s + q < len(codes)]
    start, end = s - suffixes.common_before(s, s + q), s + q + suffixes.common_after(s, s + q)
    found = np.column_stack((start, end, q))[end - start >= np.maximum(min_length, REPEATS * q)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found[:, :2], axis=0) != 0).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _may_repeat(codes: np.ndarray, text_of: np.ndarray, size: int, texts: int) -> np.ndarray:
    """Which texts have some block of ``size`` words twice; only those can hold a run."""
    blocks = mix(codes.astype(np.uint64))
    step = 1
    while step < size:
        blocks = mix(blocks[:-step] * np.uint64(0x9E3779B97F4A7C15) + blocks[step:]) if len(blocks) > step else blocks[:0]
        step *= 2
    own = blocks ^ mix(text_of[: len(blocks)].astype(np.uint64))
    order = np.sort(own)
    twice = order[1:][order[1:] == order[:-1]]
    return np.bincount(text_of[: len(blocks)][np.isin(own, twice)], minlength=texts) > 0


def _search(texts: list[str], min_length: int) -> list[tuple[str, np.ndarray]]:
    """Each text with its runs collapsed, and the runs."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) + 1 for w in split])
    begins = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)
    inside = np.ones(len(text_of), bool)
    inside[begins + sizes - 1] = False
    codes = np.empty(len(text_of), np.int64)
    known, seen = pd.factorize(np.array([w for words in split for w in words], object))
    codes[inside], codes[~inside] = known, len(seen) + np.arange(len(texts))
    searched = _may_repeat(codes, text_of, 1 << _least_block(min_length), len(texts))
    found = [np.empty((0, 3), np.int64)] * len(texts)
    if searched.any():
        kept = np.flatnonzero(searched[text_of])
        all_runs = runs(codes[kept], min_length)
        all_runs[:, :2] += (kept[all_runs[:, 0]] - all_runs[:, 0])[:, None]
        owner = text_of[all_runs[:, 0]]
        all_runs[:, :2] -= begins[owner][:, None]
        for i, own in zip(np.unique(owner), np.split(all_runs, np.flatnonzero(np.diff(owner)) + 1)):
            found[i] = own
    out = []
    for words, own in zip(split, found):
        if len(own):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        out.append((b" ".join(words).decode("utf-8", "surrogatepass"), own))
    return out


def _searched(min_length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [one for part in chunks(texts) for one in _search(texts[part], min_length)]
            start, end, period = np.concatenate([np.empty((0, 3), np.int64), *(own for _, own in found)]).T
            places = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            offsets = np.cumsum([0, *(len(own) for _, own in found)]).astype(np.int32)
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, places), pa.array([text for text, _ in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return search


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``min_length`` words that holds its smallest period
    three times or more and can't be extended; words are what stands between ASCII
    spaces.  ``runs`` has structs ``(start, length, period)`` in words, by start and
    period.  ``collapsed`` is the text with the first period of each run only, its
    words joined by single spaces.

    Null and empty texts have no runs and an empty ``collapsed``.  Texts are searched
    whole; memory grows with the longest one, by about 200 bytes a word.  Repeated
    rows each keep their own result, other columns are ignored, and an empty table
    gives an empty one.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start long, length long, period long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_searched(min_length), schema)
