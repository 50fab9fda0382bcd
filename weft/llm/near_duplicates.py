"""Near-duplicate documents by weighted MinHash signatures made of hashed darts.

Every occurrence of a five-word shingle is a region of unit weight.  Darts fall
on it at ranks that a hash fixes, so equal regions get equal darts in every
document.  A document keeps the darts below a rank chosen so that about
``k ln k + 2k`` remain; each dart belongs to one of ``k`` coordinates, and the
earliest per coordinate is the signature.  Two signatures agree in a coordinate
with the probability of the documents' weighted Jaccard similarity, at a cost
per document that hardly depends on ``k``.

Method: T. Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import apart, connected, has_bits, key_bit, key_map, small_batches, stored
from weft.llm.words import chunks, mix, occurrences, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS_PER_BAND = 4
#: Narrower buckets made of each band and one of so many bands behind it.
NARROWER = 4
#: Shingles that a task compares at once.
SHINGLES_PER_TASK = 1_000_000


def dart_signatures(elements: np.ndarray, per_text: np.ndarray, k: int) -> np.ndarray:
    """Signatures of ``k`` darts, one row per text; rows of texts without elements are zero.

    ``elements`` holds the texts' unit-weight regions as hashes, text after text.
    """
    out = np.zeros((len(per_text), k), np.uint64)
    todo = np.flatnonzero(per_text)
    starts = np.cumsum(per_text) - per_text
    darts = k * np.log(k) + 2 * k
    while len(todo):
        sizes = per_text[todo]
        owner = np.repeat(np.arange(len(todo)), sizes)
        region = elements[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[todo], sizes)]
        limit = (darts / sizes)[owner]
        rank, nth, found = np.zeros(len(region)), 0, []
        while len(region):
            nth += 1
            dart = mix(region, nth)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 1) / 2.0**53)
            below = rank < limit
            region, rank, owner, limit, dart = region[below], rank[below], owner[below], limit[below], dart[below]
            found.append((owner, rank, dart))
        owner, rank, dart = (np.concatenate(x) for x in zip(*found))
        cell = owner * k + (mix(dart, 77) % np.uint64(k)).astype(np.int64)
        order = np.lexsort((rank, cell))
        cell, dart = cell[order], dart[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        signature = np.zeros(len(todo) * k, np.uint64)
        signature[cell[first]] = dart[first]
        hit = np.bincount(cell[first] // k, minlength=len(todo)) == k
        out[todo[hit]] = signature.reshape(-1, k)[hit]
        todo, darts = todo[~hit], darts * 2
    return out


def _band_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            hashes, counts = shingles(texts[part], SHINGLE_WORDS)
            signature = dart_signatures(occurrences(hashes, counts), counts, BANDS * ROWS_PER_BAND)
            keys = np.zeros((len(counts), BANDS), np.uint64)
            for r in range(ROWS_PER_BAND):
                keys = mix(keys ^ signature[:, r::ROWS_PER_BAND], r)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                "copy_key": batch["copy_key"].iloc[part].to_numpy(),
                "bands": [row if n else [] for row, n in zip(keys, counts)],
            })


def _shingle_sets(chosen: Broadcast):
    """Shingle sets of the texts whose key may be in the map ``chosen``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[has_bits(chosen.value, batch["bit"])]
            texts = batch["text"].tolist()
            for part in chunks(texts):
                hashes, counts = shingles(texts[part], SHINGLE_WORDS)
                values = (occurrences(hashes, counts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "shingles": np.split(values, np.cumsum(counts)[:-1])})

    return sets


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose weighted shingle sets reach the similarity, checked exactly."""
    a, b = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(shared >= SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between similar documents that share a ``bucket``, without forming all pairs.

    Each bucket compares its members with one leader: the one that shares most
    buckets with others, which in a large group is the text that the rest were made
    from.  Texts unlike that leader meet in their narrower buckets; ``_links_left``
    finds what no leader links.
    """
    first = F.min(F.struct(-F.col("company"), F.xxhash64("doc_id"), "doc_id"))["doc_id"]
    leaders = stored(members.groupBy("bucket").agg(first.alias("b")), "leaders")
    pairs = members.join(leaders, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    return stored(_alike(pairs, sets), "alike")


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between texts of different groups: each probing text against all others of its cell.

    Groups that a link connects count as one from then on.  Texts of the cell's
    home group needn't probe, as all others do.
    """
    links = [np.empty((0, 2), np.int64)]
    for _, cell in rows.groupby(["bucket", "p", "q"], sort=False):
        ids, group, home = cell["doc_id"].to_numpy(), cell["group"].to_numpy().copy(), cell["home"].iloc[0]
        sizes = cell["shingles"].map(len).to_numpy()
        values = np.unique(np.concatenate(cell["shingles"].tolist()), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        held = np.zeros(values.max() + 1, np.int32)
        for i in np.flatnonzero(cell["probing"]):
            others = group != group[i]
            if group[i] == home or not others.any():
                continue
            own = values[starts[i] : starts[i] + sizes[i]]
            held[own] = 1
            shared = np.add.reduceat(held[values], starts)
            held[own] = 0
            alike = np.flatnonzero(others & (shared >= SIMILARITY * (sizes + sizes[i] - shared)))
            if len(alike):
                joined, first = np.unique(group[alike], return_index=True)
                links.append(np.column_stack((np.full(len(first), ids[i]), ids[alike[first]])))
                group[np.isin(group, [*joined, group[i]])] = home if home in joined else group[i]
    return pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def _links_left(members: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between similar documents that share a bucket and that ``links`` leave in different groups.

    In each bucket of several groups, all texts outside its largest group are compared
    with all texts.  Large buckets are dealt out as cells: part ``p`` of the texts
    outside with part ``q`` of all.
    """
    groups = connected(links).withColumnRenamed("id", "doc_id")
    placed = members.where("wide").join(groups, "doc_id", "left").join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id")
    placed = stored(placed.select("bucket", "doc_id", F.coalesce("group", "doc_id").alias("group"), "size"), "placed")
    parts = placed.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("mark"))
    largest = F.max(F.struct("n", "group", "size"))
    several = parts.groupBy("bucket").agg(
        largest["group"].alias("home"), F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"), F.count("*").alias("groups"),
        F.ceil((F.sum("size") - largest["size"]) / SHINGLES_PER_TASK).alias("ps"), F.ceil(F.sum("size") / SHINGLES_PER_TASK).alias("qs"),
    )
    several = several.where("groups > 1 and n > 2").dropDuplicates(["n", "mark"]).select("bucket", "home", "ps", "qs")
    own_p, own_q = (F.pmod(F.xxhash64("doc_id", F.lit(salt)), n) for salt, n in (("p", "ps"), ("q", "qs")))

    def cells(p: Column, q: Column) -> Column:
        return F.struct(p.alias("p"), q.alias("q"))

    outside = F.col("group") != F.col("home")
    as_any = F.transform(F.sequence(F.lit(0), F.col("ps") - 1), lambda p: cells(p, own_q))
    as_probe = F.transform(F.sequence(F.lit(0), F.col("qs") - 1), lambda q: cells(own_p, q))
    cell = F.explode(F.when(outside, F.array_union(as_any, as_probe)).otherwise(as_any))
    dealt = placed.join(several, "bucket").select("*", cell.alias("cell"))
    dealt = stored(dealt.select("bucket", "cell.*", "doc_id", "group", "home", "size", (outside & (F.col("cell.p") == own_p)).alias("probing")), "cells")
    tasks = (dealt.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_TASK + 1
    task = F.pmod(F.xxhash64("bucket", "p", "q"), F.lit(tasks)).alias("task")
    compared = dealt.drop("size").join(sets, "doc_id").groupBy(task).applyInPandas(_compared, "a long, b long")
    return stored(compared.distinct(), "links-left")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Assign every document to its group of near duplicates: rows ``(doc_id, group_id, group_size)``.

    Documents are linked when the weighted Jaccard similarity of their five-word
    shingles (lower-cased words between ASCII spaces, a repeated shingle counting
    each time) is 0.8 or more; groups are what links connect, named by their
    smallest ``doc_id``.  Exact copies are joined first by their digest and only
    one of each is compared further.

    Rows with the same ``doc_id`` are one document and give one row.  A null text
    counts as empty; empty texts are copies of one another.  Rows without a
    ``doc_id`` are left out.  An empty table gives no rows; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", "text", F.md5("text").alias("copy_key"))
    signed = stored(keyed.mapInPandas(_band_keys, "doc_id long, copy_key string, bands array<long>"), "signatures")
    firsts = stored(signed.groupBy("copy_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "firsts")
    copies = signed.select("doc_id", "copy_key").join(firsts.where("copies > 1"), "copy_key").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    distinct = signed.join(firsts.select("copy_key", F.col("first_id").alias("doc_id")), ["copy_key", "doc_id"], "left_semi")
    wide = F.transform("bands", lambda band, i: F.transform(
        F.sequence(F.lit(0), F.lit(NARROWER)), lambda step: F.xxhash64(band, F.get("bands", (i + step) % BANDS), step)
    ))
    members = distinct.select("doc_id", F.posexplode(F.flatten(wide)).alias("nth", "bucket"))
    members = members.select("doc_id", "bucket", (F.col("nth") % (NARROWER + 1) == 0).alias("wide")).distinct()
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "members")
    company = members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    members = stored(members.select("bucket", "doc_id", "wide").join(company, "doc_id"), "members")
    chosen = members.select("doc_id").distinct()
    keyed = texts.select("doc_id", "text", key_bit(F.col("doc_id")).alias("bit"))
    sets = keyed.mapInPandas(_shingle_sets(key_map(chosen)), "doc_id long, shingles array<int>")
    sets = stored(sets.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingles")

    links = _links(members, sets)
    groups = connected(copies.union(links).union(_links_left(members, links, sets)))
    groups = stored(
        signed.select("doc_id").distinct().join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("group", "doc_id").alias("group_id")),
        "groups",
    )
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(stored(sizes, "sizes"), "group_id").select("doc_id", "group_id", "group_size")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows repeated whole are kept once; rows without a ``doc_id`` are kept as they are.
    """
    surplus = stored(near_duplicate_groups(docs).where("doc_id <> group_id").select("doc_id"), "surplus")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    named, nameless = docs.where("doc_id is not null"), docs.where("doc_id is null")
    doubtful, single = apart(named, F.col("doc_id"), surplus.union(repeated))
    kept = doubtful.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(single).union(nameless)
