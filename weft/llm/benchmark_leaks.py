"""Finding benchmark items inside documents, also slightly altered ones.

An item of m characters that lies in a text with at most k edits shares at least
``m + 1 - q - k*q`` of its q-grams with it, all on neighbouring diagonals (text
position minus item position).  So shared q-grams are counted per item in bands
of diagonals that overlap by half; only bands that reach the bound are aligned,
within the band, to learn the exact number of edits.

Items go to the tasks in blocks of bounded size.  Each block is searched by a job of
its own, so neither the driver nor a task ever holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import small_batches, stored
from weft.llm.words import chunks, mix

Q = 8
EDIT_SHARE = 0.1
#: Characters of benchmark items that a task holds at once.
BLOCK_CHARS = 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "array<struct<item_id: long, start: int, end: int, edits: int>>"


_BLANKS = dict.fromkeys((9, 10, 11, 12, 13), " ")


def _lower(text: str | None) -> str:
    """Lower case, with one character for each of ``text``."""
    text = text or ""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def plain(text: str | None) -> str:
    """The form in which texts are compared: lower case, each white-space character a blank."""
    return _lower(text).translate(_BLANKS)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _qgrams(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each position on, put together from runs of 2 and 4."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    one = np.where((codes >= 9) & (codes <= 13), 32, codes).astype(np.uint64) + np.uint64(1)
    power = lambda n: np.uint64(pow(int(_BASE), n, 2**64))
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    return mix(four[:-4] * power(4) + four[4:])


def edit_budget(length: int, share: float = EDIT_SHARE) -> int:
    """Edits allowed in an item of ``length`` characters: a share of it, as far as q-grams can still prove a match."""
    return max(0, min(int(length * share), (length - Q) // Q))


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``text`` on diagonals ``low`` to ``high``, with that part's start and end.

    None if that takes more than ``most`` edits, which mostly shows long before the item's end.
    """
    width = high - low + 1
    slots = np.arange(width)
    inside = (slots + low >= 0) & (slots + low <= len(text))
    cost = np.where(inside, 0, len(item) + 1)
    start = slots + low
    padded = np.concatenate((np.zeros(max(0, -low), np.uint32), text, np.zeros(max(0, high + len(item) - len(text)) + 1, np.uint32)))
    shift = low + max(0, -low)
    skip, after = np.full(width, len(item) + 1), np.zeros(width, start.dtype)
    for j, c in enumerate(item):
        if j % 8 == 0 and cost.min() > most:
            return None
        step = cost + (padded[shift + j : shift + j + width] != c)
        skip[:-1], after[:-1] = cost[1:] + 1, start[1:]
        take = skip < step
        step, start = np.where(take, skip, step), np.where(take, after, start)
        best = np.minimum.accumulate(step - slots)
        source = np.maximum.accumulate(np.where(step - slots == best, slots, 0))
        cost, start = best + slots, start[source]
    end = slots + low + len(item)
    cost = np.where((end >= 0) & (end <= len(text)), cost, len(item) + 1)
    k = int(np.argmin(cost))
    return (int(cost[k]), int(start[k]), int(end[k])) if cost[k] <= most else None


class LeakIndex:
    """Q-grams of a block of benchmark items, searchable for whole batches of texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.items = [plain(t) for _, t in items]
        codes = [_codes(t) for t in self.items]
        grams = [_qgrams(c) for c in codes]
        sizes = np.array([len(g) for g in grams], np.int64)
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(items)), sizes)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.edits = np.array([edit_budget(len(t)) for t in self.items], np.int64)
        self.needed = np.array([max(1, len(t) + 1 - Q - k * Q) for t, k in zip(self.items, self.edits)], np.int64)

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text its matches ``(item_id, start, end, edits)`` by start, at most one per item and place."""
        out = [[] for _ in texts]
        forms = [_lower(t) for t in texts]
        for part in chunks(forms, 500_000):
            self._search(forms[part], part.start, out)
        return out

    def _search(self, texts: list[str], at: int, out: list[list]) -> None:
        if not len(self.hashes):
            return
        gap = "\0" * (2 * Q)
        codes = _codes(gap.join(texts) + gap)
        begins = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
        grams = _qgrams(codes)
        spots = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        found = np.searchsorted(self.hashes, grams[spots])
        found[found == len(self.hashes)] = 0
        true = self.hashes[found] == grams[spots]
        spots, found = spots[true], found[true]
        n = self.count[found]
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[found], n)
        item, place = self.owner[posting], self.place[posting]
        text_of = np.repeat(np.searchsorted(begins, spots, side="right") - 1, n)
        reach = np.int64(codes.size + max(map(len, self.items)) + 1)
        diagonal = np.repeat(spots, n) - place + reach - codes.size
        band = diagonal // (self.edits[item] + 1)
        key = (item * len(texts) + text_of) * (2 * reach) + band
        keys, shared = np.unique(key, return_counts=True)
        both = shared.copy()
        joined = np.diff(keys, append=-1) == 1
        both[:-1] += np.where(joined[:-1], shared[1:], 0)
        both = np.maximum(both, shared)
        for k in keys[both >= self.needed[keys // (2 * reach) // len(texts)]].tolist():
            owner, band = divmod(k, 2 * int(reach))
            i, t = divmod(owner, len(texts))
            self._verify(i, t, texts[t], band * (int(self.edits[i]) + 1) - int(reach) + codes.size - int(begins[t]), at, out)

    def _verify(self, i: int, t: int, text: str, low: int, at: int, out: list[list]) -> None:
        item, k = self.items[i], int(self.edits[i])
        high = low + 2 * k + 1
        if any(m[0] == self.ids[i] and m[1] <= high + k and m[2] >= low + len(item) - k for m in out[at + t]):
            return
        begin = max(0, low - k)
        region = text[begin : max(0, high + len(item) + k)].translate(_BLANKS)
        exact = region.find(item)
        if exact >= 0:
            match = 0, exact, exact + len(item)
        else:
            match = banded_alignment(_codes(item), _codes(region), low - k - begin, high + k - begin, k)
        if match:
            edits, start, end = match
            out[at + t].append((self.ids[i], begin + start, begin + end, edits))


def _searcher(index: Broadcast):
    """A column function that searches texts with a broadcast ``LeakIndex``."""

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [dict(zip(("item_id", "start", "end", "edits"), m)) for m in sorted(found, key=lambda m: m[1:])]
            for found in index.value.search(texts.tolist())
        ], dtype=object)

    return search


def _searches(benchmark: DataFrame) -> Iterator[Column]:
    """For each block of benchmark items the matches in the column ``text``: an array of ``(item_id, start, end, edits)``.

    Run the search of one block before asking for the next.
    """
    spark = benchmark.sparkSession
    small_batches(spark)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toLocalIterator()
        yield _searcher(spark.sparkContext.broadcast(LeakIndex(sorted((r.item_id, r.text) for r in rows))))(F.col("text"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain benchmark items: rows ``(doc_id, item_id, start, end, edits)``.

    An item matches when a part of the text differs from it by at most 10 % of
    its characters in edits, upper case and kinds of blanks aside.  ``start`` and
    ``end`` count characters of the text, the end exclusive.

    Items under eight characters say too little and are ignored, as are null items
    and texts; repeated items count once, repeated documents each.  Empty tables
    give no rows.
    """
    found = [stored(docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*"), "leaks") for leaks in _searches(benchmark)]
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged; those with a null or empty text stay."""
    for leaks in _searches(benchmark):
        docs = stored(docs.where(F.size(leaks) == 0), "no-leaks")
    return docs
