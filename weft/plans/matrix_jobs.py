"""Sparse-matrix jobs on the follow graph (``follow_edges``) and the bag of words (``doc_words``).

The follow matrix F stores, per (user1, user2), the sum of the non-null ``rel``
weights, dropping pairs that sum to 0 or have no weight; the binary matrix B
marks its stored cells with 1.  The document matrix D does the same for
(doc_id, word) with ``count``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import matrix as mx
from weft.operators import tfidf
from weft.plans.common import output_dir, publish_tsv
from weft.session import read_table
from weft.sources.delimited import read_delimited, write_delimited

# Reference SQL for the matrices the jobs start from.
FOLLOW_SQL = """(SELECT user1 AS row, user2 AS col, sum(rel) AS val FROM follow_edges
 GROUP BY 1, 2 HAVING sum(rel) IS NOT NULL AND sum(rel) <> 0)"""
BINARY_SQL = f"(SELECT row, col, 1.0::DOUBLE AS val FROM {FOLLOW_SQL})"
DOCS_SQL = """(SELECT doc_id AS row, word AS col, sum(count) AS val FROM doc_words
 GROUP BY 1, 2 HAVING sum(count) IS NOT NULL AND sum(count) <> 0)"""


def follow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mx.from_entries(read_table(spark, base_dir, "follow_edges"), "user1", "user2", "rel")


def binary_follow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mx.binarize(follow_matrix(spark, base_dir))


def document_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mx.from_entries(read_table(spark, base_dir, "doc_words"), "doc_id", "word", "count")


MATRIX_BUILD_SQL = f"SELECT * FROM {FOLLOW_SQL}"


def matrix_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The follow matrix: one cell per user pair, weights summed."""
    return follow_matrix(spark, base_dir)


MATRIX_BINARIZE_SQL = f"SELECT * FROM {BINARY_SQL}"


def matrix_binarize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored cell of the follow matrix replaced by 1."""
    return binary_follow_matrix(spark, base_dir)


MATRIX_TRANSPOSE_SQL = f"SELECT col AS row, row AS col, val FROM {FOLLOW_SQL}"


def matrix_transpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """The follow matrix transposed: followed-by instead of follows."""
    return mx.transpose(follow_matrix(spark, base_dir))


MATRIX_MULTIPLY_SQL = f"""
SELECT a.row AS row, b.row AS col, sum(a.val * b.val) AS val
FROM {FOLLOW_SQL} a JOIN {FOLLOW_SQL} b ON a.col = b.col
GROUP BY 1, 2 HAVING sum(a.val * b.val) <> 0
"""


def matrix_multiply(spark: SparkSession, base_dir: str) -> DataFrame:
    """F times its transpose: weighted counts of accounts followed in common."""
    return mx.gram(follow_matrix(spark, base_dir))


MATRIX_ROW_SUMS_SQL = f"SELECT row, sum(val) AS total FROM {FOLLOW_SQL} GROUP BY 1"


def matrix_row_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's summed outgoing weight."""
    return mx.row_sums(follow_matrix(spark, base_dir))


MATRIX_COL_SUMS_SQL = f"SELECT col, sum(val) AS total FROM {FOLLOW_SQL} GROUP BY 1"


def matrix_col_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's summed incoming weight."""
    return mx.col_sums(follow_matrix(spark, base_dir))


MATRIX_ZIP_BY_ROW_SQL = f"""
SELECT b.row, b.col, b.val, d.n::DOUBLE AS vec FROM {BINARY_SQL} b
JOIN (SELECT row, count(*) AS n FROM {BINARY_SQL} GROUP BY 1) d USING (row)
"""


def matrix_zip_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell of the binary follow matrix beside its row's out-degree."""
    b = binary_follow_matrix(spark, base_dir)
    return mx.zip_row_vector(b, mx.row_sums(b))


MATRIX_ZIP_BY_COL_SQL = f"""
SELECT b.row, b.col, b.val, d.n::DOUBLE AS vec FROM {BINARY_SQL} b
JOIN (SELECT col, count(*) AS n FROM {BINARY_SQL} GROUP BY 1) d USING (col)
"""


def matrix_zip_by_col(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell of the binary follow matrix beside its column's in-degree."""
    b = binary_follow_matrix(spark, base_dir)
    return mx.zip_col_vector(b, mx.col_sums(b))


MATRIX_ZIP_SQL = f"""
SELECT coalesce(f.row, t.row) AS row, coalesce(f.col, t.col) AS col,
       coalesce(f.val, 0.0) AS "left", coalesce(t.val, 0.0) AS "right"
FROM {FOLLOW_SQL} f FULL OUTER JOIN (SELECT col AS row, row AS col, val FROM {FOLLOW_SQL}) t
  ON f.row = t.row AND f.col = t.col
"""


def matrix_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of F beside those of its transpose: one-way and mutual follows."""
    f = follow_matrix(spark, base_dir)
    return mx.zip_cells(f, mx.transpose(f))


MATRIX_ADD_SQL = f"""
SELECT row, col, sum(val) AS val FROM (
  SELECT row, col, val FROM {FOLLOW_SQL} UNION ALL SELECT col, row, val FROM {FOLLOW_SQL})
GROUP BY 1, 2 HAVING sum(val) <> 0
"""


def matrix_add(spark: SparkSession, base_dir: str) -> DataFrame:
    """F plus its transpose: symmetric tie strength."""
    f = follow_matrix(spark, base_dir)
    return mx.add(f, mx.transpose(f))


MATRIX_SUBTRACT_SQL = f"""
SELECT row, col, sum(val) AS val FROM (
  SELECT row, col, val FROM {FOLLOW_SQL} UNION ALL SELECT col, row, -val FROM {FOLLOW_SQL})
GROUP BY 1, 2 HAVING sum(val) <> 0
"""


def matrix_subtract(spark: SparkSession, base_dir: str) -> DataFrame:
    """F minus its transpose: unreciprocated or unequal ties."""
    f = follow_matrix(spark, base_dir)
    return mx.subtract(f, mx.transpose(f))


MATRIX_HADAMARD_SQL = f"""
SELECT f.row, f.col, f.val * t.val AS val
FROM {FOLLOW_SQL} f JOIN {FOLLOW_SQL} t ON f.row = t.col AND f.col = t.row
"""


def matrix_hadamard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell-wise product of F and its transpose: weights of mutual follows."""
    f = follow_matrix(spark, base_dir)
    return mx.hadamard(f, mx.transpose(f))


MATRIX_L1_NORMALIZE_SQL = f"""
SELECT d.row AS doc_id, d.col AS word, d.val / n.norm AS val
FROM {DOCS_SQL} d JOIN (SELECT row, sum(abs(val)) AS norm FROM {DOCS_SQL} GROUP BY 1) n USING (row)
"""


def matrix_l1_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequencies: each document's counts divided by its total."""
    m = mx.l1_normalize_rows(document_matrix(spark, base_dir))
    return m.select(F.col("row").alias("doc_id"), F.col("col").alias("word"), "val")


WORD_WEIGHTS_SQL = f"""
SELECT col AS word, total,
       CASE WHEN n > 0 AND total > 0 THEN log2(n / total) END AS weight
FROM (SELECT col, sum(val) AS total FROM {DOCS_SQL} GROUP BY 1), (SELECT sum(val) AS n FROM {DOCS_SQL})
"""


def word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word's corpus total and its total-count inverse-frequency weight."""
    return tfidf.word_weights(document_matrix(spark, base_dir)).withColumnRenamed("col", "word")


MATRIX_MAP_VALUES_SQL = f"""
SELECT doc_id, word, log2(1 / val) AS val FROM ({MATRIX_L1_NORMALIZE_SQL}) WHERE val > 0 AND log2(1 / val) <> 0
"""


def information(share: Column) -> Column:
    """Bits of information in an event of this probability; null where there is none."""
    return F.when(share > 0, F.log2(1 / share))


def matrix_map_values(spark: SparkSession, base_dir: str, f: Callable[[Column], Column] = information) -> DataFrame:
    """A function of every stored term frequency, by default each word's information in its document."""
    m = mx.map_values(mx.l1_normalize_rows(document_matrix(spark, base_dir)), f)
    return m.select(F.col("row").alias("doc_id"), F.col("col").alias("word"), "val")


VECTOR_TO_MATRIX_SQL = f"SELECT 1::BIGINT AS row, col, sum(val) AS val FROM {DOCS_SQL} GROUP BY 2 HAVING sum(val) <> 0"


def vector_to_matrix(spark: SparkSession, base_dir: str, row: int = 1) -> DataFrame:
    """The corpus-wide word totals as a matrix of one row."""
    totals = mx.col_sums(document_matrix(spark, base_dir), "total").where("total <> 0")
    return mx.vector_to_matrix(totals, row, val="total").withColumn("row", F.col("row").cast("long"))


def _first_doc_sql() -> str:
    return f"(SELECT min(row) FROM {DOCS_SQL})"


MATRIX_GET_ROW_SQL = f"SELECT col AS word, val FROM {DOCS_SQL} WHERE row = {_first_doc_sql()}"


def matrix_get_row(spark: SparkSession, base_dir: str, doc_id: int | None = None) -> DataFrame:
    """One document's row of the document matrix as a word vector (default: the lowest doc id)."""
    d = document_matrix(spark, base_dir)
    if doc_id is None:
        doc_id = d.agg(F.min("row")).first()[0]
    return mx.get_row(d, doc_id).select(F.col("col").alias("word"), "val")


MATRIX_TSV_ROUND_TRIP_SQL = MATRIX_BUILD_SQL


def matrix_tsv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the follow matrix as tab-separated triples and read the folder back."""
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    path = output_dir(spark, "matrix_tsv", out_dir)
    write_delimited(follow_matrix(spark, base_dir), path)
    schema = StructType([StructField("row", LongType()), StructField("col", LongType()), StructField("val", DoubleType())])
    return read_delimited(spark, path, schema)


def _paths_sql(k: int) -> str:
    body = f"SELECT row AS a, col AS b, 1::BIGINT AS p FROM {BINARY_SQL}"
    for _ in range(k - 1):
        body = f"SELECT w.a, e.col AS b, sum(w.p)::BIGINT AS p FROM ({body}) w JOIN {BINARY_SQL} e ON w.b = e.row GROUP BY 1, 2"
    return f"SELECT a AS user_a, b AS user_b, p AS paths FROM ({body})"


FOLLOW_PATH_COUNTS_SQL = _paths_sql(3)


def follow_path_counts(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Number of directed follow paths of exactly ``k`` steps between users.

    The power ``B^k`` of the binary follow matrix, with integer counts.
    """
    w = mx.power(mx.binarize(follow_matrix(spark, base_dir), "bigint"), k)
    return w.select(F.col("row").alias("user_a"), F.col("col").alias("user_b"), F.col("val").cast("bigint").alias("paths"))


TFIDF_TOP_WORDS_SQL = f"""
WITH d AS {DOCS_SQL}, n AS (SELECT sum(val) AS n FROM d), t AS (SELECT col, sum(val) AS total FROM d GROUP BY 1),
s AS (SELECT d.row, d.col, d.val * log2(n.n / t.total) AS score FROM d JOIN t USING (col), n WHERE n.n > 0 AND t.total > 0)
SELECT row AS doc_id, col AS word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY row ORDER BY score DESC, col COLLATE "binary") AS r FROM s) WHERE r <= 300
"""


def tfidf_top_words(spark: SparkSession, base_dir: str, n_words: int = 300, out_dir: str | None = None) -> DataFrame:
    """Per document, the ``n_words`` words with the highest TF-IDF score, written as TSV."""
    top = tfidf.top_words(document_matrix(spark, base_dir), n_words)
    out = top.select(F.col("row").alias("doc_id"), F.col("col").alias("word"), "score")
    return publish_tsv(out, "tfidf_top_words", out_dir, escape=True)
