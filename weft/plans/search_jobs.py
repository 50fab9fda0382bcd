"""Searching the bag of words: an index is written once and answers every later search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import search
from weft.plans.common import output_dir
from weft.plans.matrix_jobs import DOCS_SQL, document_matrix
from weft.sources import fs

SEARCH_WORDS = ("time", "lord", "dark")

DOCUMENT_SEARCH_SQL = f"""
WITH d AS {DOCS_SQL}, n AS (SELECT sum(val) AS n FROM d), t AS (SELECT col, sum(val) AS total FROM d GROUP BY 1)
SELECT row AS doc_id, round(sum(d.val * log2(n.n / t.total)), 9) AS score, count(*)::INTEGER AS matched
FROM d JOIN t USING (col), n WHERE n.n > 0 AND t.total > 0 AND col IN {SEARCH_WORDS}
GROUP BY 1 ORDER BY score DESC, doc_id LIMIT 10
"""


def document_search(
    spark: SparkSession, base_dir: str, words: tuple[str, ...] = SEARCH_WORDS, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """The ``k`` documents that best match ``words``, by the sum of the words' TF-IDF scores.

    The index is written to ``index_dir`` by the first search; later ones read only the
    index.  After the documents have changed, use a new folder.
    """
    index_dir = output_dir(spark, "word_index", index_dir)
    if not fs.exists(spark, f"{index_dir}/_SUCCESS"):
        search.write_index(document_matrix(spark, base_dir), index_dir)
    found = search.search(spark.read.parquet(index_dir), words, k)
    return found.select(F.col("document").alias("doc_id"), "score", "matched")
