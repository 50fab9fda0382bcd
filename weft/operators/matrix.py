"""Sparse matrices as ``DataFrame(row, col, val)`` triples.

An absent cell is zero.  Construction sums duplicate coordinates and drops null
and zero sums, so every stored cell is non-zero and each coordinate appears
once.  Index columns may be of any orderable type (numbers or strings).

The product is the one operator whose intermediate size can explode: every pair
of cells sharing an inner index meets.  ``multiply`` therefore deals the result
into square blocks, each summed up in one task.  Cells of a hot inner index are
sent to the blocks that need them and meet there; only where an index has fewer
pairs than that would take copies are its pairs shuffled instead.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weft.operators.row_blocks import COL, PAIRS_PER_TASK, ROW, VAL, row_products
from weft.session import checkpointed


# Target rows per side of one salt bucket of a hot inner index.
CELL_ROWS = 2_000
# Pair tables are much larger than their inputs and rarely shrink under
# map-side combining; they are grouped in partitions of about this many rows
# (small per-task hash maps), the count taken from the exact join size.
PAIR_ROWS_PER_PARTITION = 250_000
# Pairs of cells that one block of a matrix product forms on average.
PAIRS_PER_BLOCK = 250_000
# Copied rows beyond the least possible that a product may shuffle for each pair it forms.
COPIES_PER_PAIR = 0.1


def from_entries(df: DataFrame, row: str, col: str, val: str | None = None, val_type: str = "double") -> DataFrame:
    """Sparse matrix from an entry list: duplicate coordinates summed, null/zero sums dropped.

    With ``val=None`` every entry counts 1.
    """
    v = F.lit(1).cast(val_type) if val is None else F.col(val).cast(val_type)
    entries = df.select(F.col(row).alias(ROW), F.col(col).alias(COL), v.alias(VAL))
    summed = entries.groupBy(ROW, COL).agg(F.sum(VAL).alias(VAL))
    return summed.where(F.col(VAL).isNotNull() & (F.col(VAL) != 0))


def binarize(m: DataFrame, val_type: str = "double") -> DataFrame:
    """Every stored (non-zero) cell becomes 1."""
    return m.select(ROW, COL, F.lit(1).cast(val_type).alias(VAL))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col(COL).alias(ROW), F.col(ROW).alias(COL), VAL)


def map_values(m: DataFrame, f: Callable[[Column], Column]) -> DataFrame:
    """Transform every stored value; cells that become zero or null are dropped."""
    out = m.select(ROW, COL, f(F.col(VAL)).alias(VAL))
    return out.where(F.col(VAL).isNotNull() & (F.col(VAL) != 0))


def row_sums(m: DataFrame, out: str = "total") -> DataFrame:
    """Column vector: one total per row index."""
    return m.groupBy(ROW).agg(F.sum(VAL).alias(out))


def col_sums(m: DataFrame, out: str = "total") -> DataFrame:
    """Row vector: one total per column index."""
    return m.groupBy(COL).agg(F.sum(VAL).alias(out))


def row_counts(m: DataFrame, out: str = "total") -> DataFrame:
    """Stored cells per row index."""
    return m.groupBy(ROW).agg(F.count(F.lit(1)).alias(out))


def col_counts(m: DataFrame, out: str = "total") -> DataFrame:
    """Stored cells per column index."""
    return m.groupBy(COL).agg(F.count(F.lit(1)).alias(out))


def zip_row_vector(m: DataFrame, v: DataFrame, v_val: str = "total", out: str = "vec") -> DataFrame:
    """Pair each stored cell (i, j) with ``v[i]`` (0.0 where ``v`` has no entry)."""
    vec = v.select(F.col(ROW), F.col(v_val).cast("double").alias(out))
    return m.join(vec, ROW, "left").select(ROW, COL, VAL, F.coalesce(F.col(out), F.lit(0.0)).alias(out))


def zip_col_vector(m: DataFrame, v: DataFrame, v_val: str = "total", out: str = "vec") -> DataFrame:
    """Pair each stored cell (i, j) with ``v[j]`` (0.0 where ``v`` has no entry)."""
    vec = v.select(F.col(COL), F.col(v_val).cast("double").alias(out))
    return m.join(vec, COL, "left").select(ROW, COL, VAL, F.coalesce(F.col(out), F.lit(0.0)).alias(out))


def zip_cells(a: DataFrame, b: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Every coordinate stored in ``a`` or ``b`` with both values, absent ones as 0.0."""
    x = a.select(ROW, COL, F.col(VAL).alias(left))
    y = b.select(ROW, COL, F.col(VAL).alias(right))
    z = x.join(y, [ROW, COL], "full_outer")
    return z.select(ROW, COL, F.coalesce(F.col(left), F.lit(0.0)).alias(left), F.coalesce(F.col(right), F.lit(0.0)).alias(right))


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise sum; cells that cancel to zero are not stored."""
    both = a.select(ROW, COL, VAL).unionByName(b.select(ROW, COL, VAL))
    summed = both.groupBy(ROW, COL).agg(F.sum(VAL).alias(VAL))
    return summed.where(F.col(VAL) != 0)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise difference ``a - b``; equal cells vanish."""
    return add(a, b.select(ROW, COL, (-F.col(VAL)).alias(VAL)))


def hadamard(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise product: only coordinates stored in both survive."""
    x = a.select(ROW, COL, F.col(VAL).alias("_a"))
    y = b.select(ROW, COL, F.col(VAL).alias("_b"))
    prod = x.join(y, [ROW, COL]).select(ROW, COL, (F.col("_a") * F.col("_b")).alias(VAL))
    return prod.where(F.col(VAL) != 0)


def l1_normalize_rows(m: DataFrame) -> DataFrame:
    """Divide every cell by the sum of absolute values of its row."""
    norms = m.groupBy(ROW).agg(F.sum(F.abs(VAL)).alias("_norm"))
    return m.join(norms, ROW).select(ROW, COL, (F.col(VAL) / F.col("_norm")).alias(VAL))


def get_row(m: DataFrame, index) -> DataFrame:
    """One row as a vector ``(col, val)``."""
    return m.where(F.col(ROW) == F.lit(index)).select(COL, VAL)


def vector_to_matrix(v: DataFrame, index, key: str = COL, val: str = VAL) -> DataFrame:
    """A one-row matrix from a vector ``(key, val)``."""
    return v.select(F.lit(index).alias(ROW), F.col(key).alias(COL), F.col(val).alias(VAL))


def salted_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``key`` with hot keys spread over a grid.

    A key with ``n`` left rows and ``m`` right rows is split into
    ``ceil(n / cell_rows)`` by ``ceil(m / cell_rows)`` buckets: each left row goes
    to one bucket row (by a hash of ``left_id``) and is copied to every bucket
    column, and the other way round for right rows.  Each bucket then produces at
    most about ``cell_rows`` squared pairs, spread over many tasks, instead of
    ``n * m`` pairs in one task.  The result is exactly the plain join.

    The table of keys above ``cell_rows`` on some side is joined to both inputs;
    Spark broadcasts it only where its real size allows.  The exact number of
    joined rows sets how many partitions the join runs in.
    """
    n_left = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    n_right = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    per_key = n_left.join(n_right, key)
    rows = int(per_key.agg(F.sum(F.col("_nl") * F.col("_nr"))).first()[0] or 0)
    # The join's output, not its input, sets the work: partition both sides by
    # the join keys into as many partitions as the output needs.  (Left to
    # itself, adaptive execution sizes partitions by input bytes and may run a
    # join that multiplies a small input into millions of pairs in one task.)
    parts = max(1, -(-rows // PAIR_ROWS_PER_PARTITION))
    hot = per_key.where((F.col("_nl") > cell_rows) | (F.col("_nr") > cell_rows)).select(
        key,
        F.ceil(F.col("_nl") / cell_rows).cast("int").alias("_sl"),
        F.ceil(F.col("_nr") / cell_rows).cast("int").alias("_sr"),
    )
    lft = left.join(hot, key, "left").select(
        "*",
        F.pmod(F.xxhash64(F.col(left_id)), F.coalesce(F.col("_sl"), F.lit(1))).cast("int").alias("_bl"),
    )
    lft = lft.withColumn("_br", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_sr"), F.lit(1)) - 1))).drop("_sl", "_sr")
    rgt = right.join(hot, key, "left").select(
        "*",
        F.pmod(F.xxhash64(F.col(right_id)), F.coalesce(F.col("_sr"), F.lit(1))).cast("int").alias("_br"),
    )
    rgt = rgt.withColumn("_bl", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_sl"), F.lit(1)) - 1))).drop("_sl", "_sr")
    keys = [key, "_bl", "_br"]
    joined = lft.repartition(parts, *keys).join(rgt.repartition(parts, *keys), keys)
    return joined.drop("_bl", "_br")


def block_pairs(left: DataFrame, right: DataFrame, symmetric: bool = False, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """``(block, l, r)``: every pair of a left and a right row with the same ``k``, partitioned by ``block``.

    Both inputs have the columns ``id``, ``k`` and whatever else a pair needs;
    ``l`` and ``r`` are structs of all but ``k``.  Ids are hashed into ``n``
    groups, and each pair of groups is a block, so all pairs of two ids are in
    one block and can be aggregated by ``(block, l.id, r.id)`` without a shuffle.
    ``n`` follows from the exact number of pairs, so that a block has about
    ``pairs_per_block`` of them.

    Rows are copied to ``n`` blocks each, where they meet, so a ``k`` that many
    rows share is split among all blocks, and its pairs are never shuffled.  A
    ``k`` that few rows share has fewer pairs than such copies.  Where that would
    add much to the work, its pairs are formed first and then sent to their blocks.

    With ``symmetric`` both inputs are the same rows, and of the pairs
    ``(x, y)`` and ``(y, x)`` only one is formed.
    """
    counts = left.groupBy("k").agg(F.count(F.lit(1)).alias("nl")).join(right.groupBy("k").agg(F.count(F.lit(1)).alias("nr")), "k")
    counts = checkpointed(counts.select("k", (F.col("nl") * F.col("nr")).alias("pairs"), (F.col("nl") + F.col("nr")).alias("rows")))
    pairs = int(counts.agg(F.sum("pairs")).first()[0] or 0)
    n = max(1, math.ceil(math.sqrt(pairs / pairs_per_block)))
    spare = counts.withColumn("spare", F.col("rows") * n - F.col("pairs"))
    if n == 1 or (spare.where("spare > 0").agg(F.sum("spare")).first()[0] or 0) <= pairs * COPIES_PER_PAIR:
        return _meet_in_blocks(left, right, symmetric, n, DataFrame.repartitionById)
    many, few = spare.where("spare <= 0").select("k"), spare.where("spare > 0").select("k")
    # Both parts are partitioned alike, so their union is too.
    met = _meet_in_blocks(left.join(many, "k"), right.join(many, "k"), symmetric, n, DataFrame.repartition)
    return met.unionByName(_send_pairs(left.join(few, "k"), right, symmetric, n))


def _group(id: str, n: int) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(n)).cast("int")


def _in_blocks(df: DataFrame, symmetric: bool, n: int, partition: Callable) -> DataFrame:
    """Replace the groups ``p`` and ``q`` by their ``block``, and partition by it."""
    block = F.expr("q * (q + 1) div 2 + p") if symmetric else F.col("p") * n + F.col("q")
    dealt = df.select(block.cast("int").alias("block"), *[c for c in df.columns if c not in ("p", "q")])
    return partition(dealt, n * (n + 1) // 2 if symmetric else n * n, F.col("block"))


def _structs(left: DataFrame, right: DataFrame) -> tuple[Column, Column]:
    return F.struct(*[c for c in left.columns if c != "k"]), F.struct(*[c for c in right.columns if c != "k"])


def _meet_in_blocks(left: DataFrame, right: DataFrame, symmetric: bool, n: int, partition: Callable) -> DataFrame:
    """Copy each row to all blocks of its group, and form the pairs there."""
    last = F.lit(n - 1)
    lft, rgt = _structs(left, right)
    # In a symmetric product the left group never comes after the right one.
    down = left.select("k", _group("id", n).alias("p"), lft.alias("l"), F.lit(None).cast(right.select(rgt).schema[0].dataType).alias("r"))
    down = down.withColumn("q", F.explode(F.sequence(F.col("p") if symmetric else F.lit(0), last)))
    across = right.select("k", _group("id", n).alias("q"), F.lit(None).cast(left.select(lft).schema[0].dataType).alias("l"), rgt.alias("r"))
    across = across.withColumn("p", F.explode(F.sequence(F.lit(0), F.col("q") if symmetric else last)))
    dealt = _in_blocks(down.unionByName(across).withColumn("same", F.col("p") == F.col("q")), symmetric, n, partition)
    met = dealt.groupBy("block", "k").agg(F.collect_list("l").alias("ls"), F.collect_list("r").alias("rs"), F.first("same").alias("same"))
    met = met.select("block", "same", "rs", F.explode("ls").alias("l")).select("block", "same", "l", F.explode("rs").alias("r"))
    if symmetric:
        met = met.where(~F.col("same") | (F.col("l.id") <= F.col("r.id")))
    return met.select("block", "l", "r")


def _send_pairs(left: DataFrame, right: DataFrame, symmetric: bool, n: int) -> DataFrame:
    """Form the pairs, and send each to its block."""
    lft, rgt = _structs(left, right)
    met = left.select("k", lft.alias("l")).join(right.select("k", rgt.alias("r")), "k")
    met = met.select("l", "r", _group("l.id", n).alias("p"), _group("r.id", n).alias("q"))
    if symmetric:
        met = met.where("p < q or (p = q and l.id <= r.id)")
    return _in_blocks(met, symmetric, n, DataFrame.repartition)


def mirror(df: DataFrame, a: str, b: str) -> DataFrame:
    """From one half of a symmetric relation, add the ``(b, a)`` rows in one pass; other columns are copied."""
    cols = [c for c in df.columns if c not in (a, b)]
    fwd = F.struct(F.col(a).alias(a), F.col(b).alias(b), *cols)
    rev = F.struct(F.col(b).alias(a), F.col(a).alias(b), *cols)
    both = F.when(F.col(a) == F.col(b), F.array(fwd)).otherwise(F.array(fwd, rev))
    return df.select(F.inline(both))


def _left(m: DataFrame) -> DataFrame:
    return m.select(F.col(ROW).alias("id"), F.col(COL).alias("k"), F.col(VAL).alias("v"))


def _right(m: DataFrame) -> DataFrame:
    return _left(transpose(m))


def _products(x: DataFrame, y: DataFrame, symmetric: bool, pairs_per_block: int) -> DataFrame:
    pairs = block_pairs(x, y, symmetric, pairs_per_block)
    total = F.sum(F.col("l.v") * F.col("r.v")).alias(VAL)
    return pairs.groupBy("block", F.col("l.id").alias(ROW), F.col("r.id").alias(COL)).agg(total).where(F.col(VAL) != 0).drop("block")


def multiply(a: DataFrame, b: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """Matrix product ``a @ b``: sum over k of a(i, k) * b(k, j); zero sums are not stored.

    Both inputs are checkpointed first: the sizing job and the product read
    them, and a lost executor never recomputes their lineage.
    """
    return _products(_left(checkpointed(a)), _right(checkpointed(b)), False, pairs_per_block)


def power(m: DataFrame, k: int, pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """The product of ``k`` copies of a square matrix; each power but the last is checkpointed once."""
    if k < 1:
        raise ValueError("k must be at least 1")
    m = checkpointed(m)
    product = m
    for step in range(2, k + 1):
        product = _products(_left(product), _right(m), False, pairs_per_block)
        product = checkpointed(product) if step < k else product
    return product


def gram(m: DataFrame, pairs_per_block: int | None = None) -> DataFrame:
    """``m @ m.T``, the symmetric product of a matrix with its transpose.

    Where rows share a hub, nearly every two of them have a product.  Values of type
    double are therefore multiplied in packed rows, which are neither copied nor shuffled
    for that.  Of other types one half is formed and summed, and mirrored afterwards.
    """
    m = checkpointed(m)
    if isinstance(m.schema[VAL].dataType, DoubleType):
        return row_products(m, pairs_per_block or PAIRS_PER_TASK)
    return mirror(_products(_left(m), _left(m), True, pairs_per_block or PAIRS_PER_BLOCK), ROW, COL)


class SparseMatrix:
    """A thin, chainable view of a ``(row, col, val)`` DataFrame.

    Every method returns a new ``SparseMatrix`` (or a vector DataFrame) built
    by the functions of this module, so ``A.multiply(A.transpose())`` and
    ``multiply(a, transpose(a))`` are the same plan.
    """

    def __init__(self, df: DataFrame):
        self.df = df.select(ROW, COL, VAL)

    @classmethod
    def from_entries(cls, df: DataFrame, row: str, col: str, val: str | None = None, val_type: str = "double") -> "SparseMatrix":
        return cls(from_entries(df, row, col, val, val_type))

    def binarize(self) -> "SparseMatrix":
        return SparseMatrix(binarize(self.df))

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(transpose(self.df))

    def map_values(self, f: Callable[[Column], Column]) -> "SparseMatrix":
        return SparseMatrix(map_values(self.df, f))

    def multiply(self, other: "SparseMatrix") -> "SparseMatrix":
        return SparseMatrix(multiply(self.df, other.df))

    def gram(self) -> "SparseMatrix":
        """``self @ self.T`` computed on one half and mirrored."""
        return SparseMatrix(gram(self.df))

    def add(self, other: "SparseMatrix") -> "SparseMatrix":
        return SparseMatrix(add(self.df, other.df))

    def subtract(self, other: "SparseMatrix") -> "SparseMatrix":
        return SparseMatrix(subtract(self.df, other.df))

    def hadamard(self, other: "SparseMatrix") -> "SparseMatrix":
        return SparseMatrix(hadamard(self.df, other.df))

    def l1_normalize_rows(self) -> "SparseMatrix":
        return SparseMatrix(l1_normalize_rows(self.df))

    def row_sums(self) -> DataFrame:
        return row_sums(self.df)

    def col_sums(self) -> DataFrame:
        return col_sums(self.df)

    def zip_rows(self, v: DataFrame, v_val: str = "total") -> DataFrame:
        return zip_row_vector(self.df, v, v_val)

    def zip_cols(self, v: DataFrame, v_val: str = "total") -> DataFrame:
        return zip_col_vector(self.df, v, v_val)

    def zip(self, other: "SparseMatrix") -> DataFrame:
        return zip_cells(self.df, other.df)

    def get_row(self, index) -> DataFrame:
        return get_row(self.df, index)
