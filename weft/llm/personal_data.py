"""Personal data in texts, and the terms that give it away, with Spark expressions only.

Addresses, numbers and cards are found by pattern.  Masking them is not enough if
other words of the document point to them, so corpus statistics decide which do:
the pointwise mutual information of an entity and a term beside it, over documents,
is compared with the information content of the entity.  A term that reveals more
than the allowed share is a span of its own, to be generalised like the rest.

Method: D. Sánchez and M. Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.tables import stored

#: Patterns by kind.  Possessive repeats and starts tied to the begin of a run match the same
#: text as plain ones would, in linear time on any input.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]

#: Share of an entity's information that a term may reveal.
MAX_DISCLOSED = 0.9
#: Documents, as of the whole corpus, that join those of an entity when a term's share among them is
#: estimated: the fewer documents name the entity, the more they draw it to the term's usual share.
PRIOR_DOCUMENTS = 0.5
#: Characters between the ends of an entity and the start of words that count as being together with it.
NEAR = 40

_SPAN = "struct<start: int, kind: int, end: int, entity: bigint>"
_EDGE_OF_WORD = r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def doubled(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), doubled) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind in ``text``, left to right: an array of ``(start, kind, end, entity)``.

    Positions count characters; ``kind`` is its number in ``KINDS`` and ``entity`` a hash of the value.
    """
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, m: F.struct(F.length(b).alias("gap"), m.alias("value")))

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.xxhash64(x["value"]).alias("entity"))
        return F.struct(end.alias("at"), F.when(_valid(kind, x["value"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _terms(text: Column) -> Column:
    """Hashes of the different words of a text, runs of letters in lower case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"\P{L}+"), lambda w: F.xxhash64(w)))


def _each_text_once(texts: DataFrame) -> DataFrame:
    """One row of each text; only texts that occur repeatedly are brought together."""
    repeated = stored(texts.groupBy("text_key").count().where("count > 1").select("text_key"), "repeated")
    single = texts.join(repeated, "text_key", "left_anti").select("text_key", "text")
    return single.union(texts.join(repeated, "text_key", "left_semi").select("text_key", "text").dropDuplicates(["text_key"]))


def _free_words(found: DataFrame) -> DataFrame:
    """Words outside all spans, with their places: rows ``(text_key, term, start, end)``."""
    pieces = found.select("text_key", F.posexplode(F.split("text", _EDGE_OF_WORD, -1)).alias("nth", "piece"))
    end = F.sum(F.length("piece")).over(Window.partitionBy("text_key").orderBy("nth")).cast("int")
    words = pieces.select("text_key", "piece", (end - F.length("piece")).alias("start"), end.alias("end")).where(F.col("piece").rlike(r"^\p{L}"))
    spans = found.select("text_key", F.inline("spans")).select("text_key", F.lit(None).cast("long").alias("term"), "start", "end", F.lit(False).alias("word"))
    both = spans.unionByName(words.select("text_key", F.xxhash64(F.lower("piece")).alias("term"), "start", "end", F.lit(True).alias("word")))
    order = Window.partitionBy("text_key").orderBy("start", "word")
    # Words don't overlap each other, so only a span can start inside one.
    covered = F.coalesce(F.max(F.when(~F.col("word"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0)) > F.col("start"), F.lit(False))
    entered = F.coalesce(F.lead("start").over(order) < F.col("end"), F.lit(False))
    placed = both.withColumn("taken", covered | entered)
    return placed.where("word and not taken").select("text_key", "term", "start", "end")


def _disclosing(found: DataFrame, words: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that reveal an entity they stand beside: rows ``(text_key, term)``.

    Words count as being together with an entity within ``NEAR`` characters of it, so
    there are only a few pairs for every word, however many entities a text names.
    All tables hold each text once, so copies are no evidence of their own.
    """
    everywhere = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = texts.count()
    mentions = found.select("text_key", F.inline("spans"))
    entities = mentions.groupBy("entity").agg(F.count_distinct("text_key").alias("n_entity"))
    cell = F.floor(F.col("point") / NEAR)
    ends = mentions.select("text_key", "entity", F.explode(F.array("start", "end")).alias("point"))
    ends = ends.select("*", F.explode(F.sequence(cell - 1, cell + 1)).alias("cell"))
    near = words.withColumn("cell", F.floor(F.col("start") / NEAR)).join(ends, ["text_key", "cell"]).where(F.abs(F.col("start") - F.col("point")) <= NEAR)
    near = stored(near.select("text_key", "entity", "term").distinct(), "near-terms")
    together = near.groupBy("entity", "term").agg(F.count("*").alias("n_both")).join(entities, "entity").join(everywhere, "term")
    information = F.log2(total / F.col("n_entity"))
    usual = F.col("n_term") / total
    share = (F.col("n_both") + PRIOR_DOCUMENTS * usual) / (F.col("n_entity") + PRIOR_DOCUMENTS)
    telling = together.where((information > 0) & (F.log2(share / usual) > MAX_DISCLOSED * information)).select("entity", "term")
    return near.join(telling, ["entity", "term"]).select("text_key", "term").distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """All spans of every text: rows ``(doc_id, base, spans)``, one for each row of ``docs``.

    ``base`` holds the matches of the patterns, ``spans`` these and the disclosing
    terms, each by start, then kind.  A null text counts as empty and has no spans;
    an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    spans = F.array_sort(F.concat(*(pattern_spans(F.col("text"), kind) for kind in PATTERNS)))
    every = stored(texts.select("doc_id", "text_key", spans.alias("spans"), "text").withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "spans")
    found = every.where("text is not null").dropDuplicates(["text_key"])
    words = stored(_free_words(found), "free-words")
    telling = _disclosing(found, words, _each_text_once(texts))
    term = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", F.col("term").alias("entity"))
    more = words.join(telling, ["text_key", "term"]).groupBy("text_key").agg(F.collect_list(term).alias("more"))
    both = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more")))
    return every.select("doc_id", "text_key", "spans").join(stored(more, "term-spans"), "text_key", "left").select("doc_id", F.col("spans").alias("base"), both.alias("spans"))


def generalised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*map(F.lit, KINDS))

    def replaced(acc: Column, s: Column) -> Column:
        more = F.concat(acc["text"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), F.get(names, s["kind"]), F.lit(">"))
        late = s["start"] >= acc["at"]
        return F.struct(F.when(late, s["end"]).otherwise(acc["at"]).alias("at"), F.when(late, more).otherwise(acc["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, replaced, lambda acc: F.concat(acc["text"], F.substr(text, acc["at"] + 1, F.length(text))))
