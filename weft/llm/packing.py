"""Packing documents into training sequences of several permitted lengths.

Best fit decreasing for bins of variable size and cost: pieces go, longest
first, where they leave the least room; if none fits, a bin opens whose size is
cheapest per token among those that hold the piece.  At the end every bin shrinks
to the smallest size that holds its contents, so the lengths are settled jointly
and not one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import stored

SIZES = (512, 1024, 2048, 4096, 8192)
#: Pieces packed together in one task; more of them hardly fill bins better.
PIECES_PER_TASK = 100_000


def sequence_cost(size: int) -> float:
    """Relative cost of training on a sequence: its tokens, a fixed part, and attention, which grows with the square."""
    return 64 + size + size * size / 65_536


def best_fit(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> tuple[list[int], list[int]]:
    """The bin of each length, and the size of each bin; no length may exceed the largest size."""
    sizes = tuple(sorted(sizes))
    opening = [min(sizes[i:], key=lambda s: sequence_cost(s) / s) for i in range(len(sizes))]
    room: dict[int, list[int]] = {}
    rooms: list[int] = []
    bin_of, used = [0] * len(lengths), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        at = bisect_left(rooms, n)
        if at < len(rooms):
            left = rooms[at]
            b = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
        else:
            left, b = opening[bisect_left(sizes, n)], len(used)
            used.append(0)
        bin_of[i] = b
        used[b] += n
        if left > n:
            if left - n not in room:
                room[left - n] = []
                insort(rooms, left - n)
            room[left - n].append(b)
    return bin_of, [sizes[bisect_left(sizes, n)] for n in used]


def _packed(sizes: tuple[int, ...]):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        pieces = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if not len(pieces):
            return
        bin_of, capacity = best_fit(pieces["n_tokens"].tolist(), sizes)
        pieces["bin_id"] = np.array(bin_of) + (TaskContext.get().partitionId() << 32)
        pieces["capacity"] = np.array(capacity)[bin_of]
        pieces = pieces.sort_values(["bin_id", "n_tokens", "doc_id", "start"], ascending=[True, False, True, True])
        pieces["position"] = pieces.groupby("bin_id")["n_tokens"].cumsum() - pieces["n_tokens"]
        yield pieces

    return pack


def pack_sequences(lengths: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Pack ``lengths(doc_id, n_tokens)`` into sequences: one row per piece of a document.

    Rows are ``(doc_id, start, n_tokens, bin_id, capacity, position)``: tokens from
    ``start`` on lie in sequence ``bin_id``, which has ``capacity`` tokens, at
    ``position``.  Only documents longer than the largest size are cut, into full
    sequences and a rest.  Repeated rows are packed each; null, zero and negative
    lengths have nothing to pack and give no row; a null ``doc_id`` stays null.
    """
    most = max(sizes)
    rows = stored(lengths.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long").alias("total")), "lengths").where("total > 0")
    pieces = rows.select("doc_id", "total", F.explode(F.expr(f"sequence(0L, total - 1, {most}L)")).alias("start"))
    pieces = stored(pieces.select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(most)).alias("n_tokens")), "pieces")
    tasks = pieces.count() // PIECES_PER_TASK + 1
    schema = "doc_id long, start long, n_tokens long, bin_id long, capacity long, position long"
    return pieces.repartition(tasks).mapInPandas(_packed(tuple(sizes)), schema).select("doc_id", "start", "n_tokens", "bin_id", "capacity", "position")
