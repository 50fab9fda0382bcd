"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
kept and ``folder`` holds the other tables, and returns a DataFrame.  All but the
last return the columns of ``docs``.  ``run`` writes every result as Parquet and
starts the next stage from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import benchmark_leaks, line_runs, near_duplicates, packing, toxicity
from weft.llm.jobs import held_out
from weft.llm.tables import stored
from weft.llm.token_files import encoded_lengths
from weft.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model finds toxic go."""
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.where(toxicity.toxicity("text", model, docs) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that an earlier document has are cut out; a document that was nothing else goes."""
    removed = "removed_lines"
    while removed in docs.columns:
        removed += "_"
    shorter = line_runs.without_repeated_runs(docs, count_as=removed)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return shorter.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left, packed into training sequences by the lengths that its token files have."""
    return packing.pack_sequences(encoded_lengths(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
