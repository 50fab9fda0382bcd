"""Jobs over the tables of a folder, each a function ``(spark, folder)`` returning its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import chat_format
from weft.llm.benchmark_leaks import benchmark_leaks as find_leaks
from weft.llm.licenses import BASE_PHRASES, license_matches
from weft.llm.line_runs import without_repeated_runs
from weft.llm.near_duplicates import near_duplicate_groups
from weft.llm.packing import pack_sequences
from weft.llm.periodic_runs import periodic_runs
from weft.llm.personal_data import PATTERNS, personal_spans, span_text
from weft.llm.repetition import repetition_rules
from weft.llm.tables import stored
from weft.llm.token_counts import token_count
from weft.llm.token_files import token_file_index, write_token_files
from weft.llm.toxicity import toxicity, train_toxicity
from weft.llm.whitening import fit_whitening, identity_error, usable_vectors, whitened
from weft.session import new_output_dir, read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word pieces in every document."""
    return read_table(spark, folder, "documents").select("doc_id", token_count(spark, "text").alias("n_tokens"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain items of the benchmark, exactly or slightly altered."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return pack_sequences(token_counts(spark, folder))


def held_out() -> Column:
    """One document in five by its id, never used to learn labels."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity("text", model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the number of lines it lost."""
    return without_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    return repetition_rules(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and list the documents as read back from them."""
    path = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return token_file_index(spark, path)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations as training text, and describe each as read back: its turns and what lies under the loss mask."""
    written = stored(chat_format.format_conversations(turns), "conversations")
    texts = written.select("conv_id", chat_format.formatted_text().alias("text"), chat_format.loss_text().alias("loss"))
    read = texts.select("conv_id", "loss", F.length("text").alias("chars"), chat_format.turns(F.col("text")).alias("turns"))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )


def _is_kind(number: int):
    return lambda span: span["kind"] == number


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: matches by kind, their digest, and all spans with the disclosing terms."""
    found = personal_spans(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes, with the places of the three base phrases."""
    found = license_matches(read_table(spark, folder, "documents"))
    base = F.filter("matches", lambda m: F.coalesce(m["phrase"].isin(*BASE_PHRASES), F.lit(False)))
    found = found.withColumn("base", base)
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("matches.label")), ",").alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most repeats, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Rounded ratios keep the order of exact ones, as lengths stay far below 2^26 words.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = found.withColumn("best", F.array_min(ranked))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_components(vectors: DataFrame) -> DataFrame:
    """Every usable row of ``vectors(vec_id, vector)``, whole numbers, along the eight leading components of all of them.

    ``deviation`` is exact; it is null where it exceeds a long.
    """
    vectors = stored(usable_vectors(vectors, "vector"), "vectors")
    model = fit_whitening(vectors, "vector")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], columns)
    sums, shares = F.lit(model.sums).cast("array<long>"), F.lit([float(e) / model.trace for e in model.eigenvalues])
    gaps = F.transform("vector", lambda x, i: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), F.get(sums, i)))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(whitened(F.col("vector"), model)).alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, "vector", model)).alias("identity_error"),
    )
