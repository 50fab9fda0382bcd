"""Token ids in patched frame-of-reference blocks.

A segment holds the ids of consecutive documents in blocks of 128.  A block
stores its minimum, the differences from it packed at a width that most of them
fit, and a list of exceptions for the rest.  The width is that of the percentile
which makes the block smallest.  An index of block starts leads a segment, so any
range of ids can be read without unpacking what lies before.

Segments are rows of Parquet files, beside the ids and lengths of their documents:
Spark writes, commits and reads the files on any storage it knows.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm.tables import small_batches
from weft.llm.words import chunks

BLOCK = 128
PERCENTILES = (75, 90, 95, 100)
END_ID = 2

#: Characters that vocabularies take for white space, all below the table's last entry.
_SPACE = np.zeros(0x3002, bool)
_SPACE[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = True
#: Characters of the texts in one segment; a longer text has its own.
SEGMENT_CHARS = 1_000_000
#: What a text is cut by, beside white space (1): a sign behind a letter.
_SIGN, _LETTER = 2, 3
#: Distinct pieces after which those that have not come again are forgotten.
_MEMO = 250_000
#: New pieces that the tokenizer gets as one text.
_TOGETHER = 1_000

_FILES = "part int, segment int, before long, doc_ids array<long>, lengths array<long>, n_ids long, payload binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: their number, the index of block starts, then the blocks.

    A block is its minimum (4 bytes), width and number of exceptions (1 byte each),
    the packed differences, and the exceptions' places (1 byte) and values (4 bytes).
    """
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate((ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids)))).astype(np.uint32).reshape(n_blocks, BLOCK)
    low = padded.min(axis=1, initial=2**32 - 1)
    rest = padded - low[:, None]
    ordered = np.sort(rest, axis=1)
    ranks = [BLOCK * p // 100 for p in PERCENTILES]
    widths = np.stack([np.frexp(ordered[:, r - 1].astype(float))[1] for r in ranks], axis=1)
    sizes = np.stack([widths[:, i] * BLOCK // 8 + 5 * (BLOCK - r) for i, r in enumerate(ranks)], axis=1)
    width = widths[np.arange(n_blocks), sizes.argmin(axis=1)]
    over = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    block, place = np.nonzero(over)
    place, value, patches = place.astype(np.uint8), rest[over].astype("<u4"), np.searchsorted(block, np.arange(n_blocks + 1)).tolist()
    blocks: list[bytes] = [b""] * n_blocks
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        bits = (rest[rows, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
        packed = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        for i, row in enumerate(rows.tolist()):
            start, end = patches[row], patches[row + 1]
            head = struct.pack("<IBB", low[row], w, end - start)
            blocks[row] = head + packed[i].tobytes() + place[start:end].tobytes() + value[start:end].tobytes()
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u4")
    return struct.pack("<I", len(ids)) + starts.tobytes() + b"".join(blocks)


def unpack_ids(payload: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of what ``pack_ids`` made, reading only the blocks that hold them."""
    n, = struct.unpack_from("<I", payload)
    end = n if end is None else min(end, n)
    if start >= end:
        return np.empty(0, np.uint32)
    n_blocks = -(-n // BLOCK)
    body = 4 + 4 * n_blocks
    data = np.frombuffer(payload, np.uint8)
    first, last = start // BLOCK, -(-end // BLOCK)
    at = np.frombuffer(payload, "<u4", n_blocks, 4)[first:last].astype(np.int64) + body
    low = data[at[:, None] + np.arange(4)].copy().view("<u4").ravel()
    width, patched = data[at + 4].astype(np.int64), data[at + 5].astype(np.int64)
    out = np.empty((len(at), BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        packed = data[at[rows][:, None] + 6 + np.arange(w * BLOCK // 8)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        out[rows] = (bits.astype(np.uint32) << np.arange(w, dtype=np.uint32)).sum(axis=2, dtype=np.uint32)
    for row in np.flatnonzero(patched).tolist():
        places = at[row] + 6 + width[row] * BLOCK // 8
        out[row, data[places : places + patched[row]]] = np.frombuffer(payload, "<u4", patched[row], places + patched[row])
    return (out + low[:, None]).ravel()[start - first * BLOCK : end - first * BLOCK]


class TextEncoder:
    """Encodes texts with a byte-level vocabulary, each distinct piece once.

    Such vocabularies never join white space with what stands before it, nor a letter
    with a sign behind it.  So a text can be cut there, and its ids are those of the pieces.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.memo: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        # Tokens that were added to the vocabulary are found in any text, so none may be cut.
        added = {c for token in self.tokenizer.get_added_tokens_decoder().values() for c in token.content}
        signs = [c for c in range(0x21, 0x7F) if not chr(c).isalpha() and chr(c) not in added]
        self.signs = frozenset(map(chr, signs))
        self.kind = _SPACE.astype(np.uint8)
        self.kind[signs] = _SIGN
        self.kind[[c for c in range(0x7F) if chr(c).isalpha()]] = _LETTER

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id behind it, and how many each text has."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        kind = self.kind[np.minimum(codes, len(self.kind) - 1)]
        begins = kind == 1
        begins[1:] &= kind[:-1] != 1
        begins[1:] |= (kind[1:] == _SIGN) & (kind[:-1] == _LETTER)
        begins[(ends - sizes)[sizes > 0]] = True
        begins = np.flatnonzero(begins)
        offsets = pa.py_buffer(np.append(begins, len(codes)) * codes.itemsize)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(codes)]).dictionary_encode()

        ids_of = [*self._piece_ids(pieces.dictionary.to_pylist()), np.array([END_ID], "<u4").tobytes()]
        n_ids = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        first = np.cumsum(n_ids) - n_ids
        text_ends = np.searchsorted(begins, ends)
        sequence = np.insert(pieces.indices.to_numpy().astype(np.int64), text_ends, len(ids_of) - 1)
        n = n_ids[sequence]
        until = np.cumsum(n)
        ids = np.frombuffer(b"".join(ids_of), "<u4")[np.arange(until[-1]) + np.repeat(first[sequence] - until + n, n)]
        return ids, np.diff(until[text_ends + np.arange(len(texts))], prepend=0)

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, both as four bytes a character or id."""
        if len(self.memo) > _MEMO:
            self.memo, self.older = {}, self.memo
        unknown = [p for p in pieces if p not in self.memo]
        again = {p: self.older[p] for p in unknown if p in self.older}
        self.memo.update(again)
        new = [p for p in unknown if p not in again]
        texts = [p.decode("utf-32-le") for p in new]
        spaced = [i for i, t in enumerate(texts) if t[0].isspace() and not t[-1].isspace()]
        signed = [i for i, t in enumerate(texts) if t[0] in self.signs and "A" <= t[-1] <= "z" and t[-1].isalpha()]
        # Put one after another, these pieces stay apart, so many are encoded at once.
        for group in (spaced, signed):
            for start in range(0, len(group), _TOGETHER):
                some = group[start : start + _TOGETHER]
                self.memo.update(zip([new[i] for i in some], self._encode_joined([texts[i] for i in some])))
        for i in set(range(len(new))).difference(spaced, signed):
            self.memo[new[i]] = self._ids(texts[i]).tobytes()
        return [self.memo[p] for p in pieces]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_joined(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces as one text and cut its ids where the pieces end."""
        ids = self._ids("".join(pieces))
        ends = np.cumsum([len(p.encode()) for p in pieces], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
        return [ids[start:end].tobytes() for start, end in zip([0, *cuts.tolist()], cuts.tolist())]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this process, which keeps what it knows from one task to the next."""
    return TextEncoder(tokenizer_path)


def _segments(tokenizer_path: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, segment, before = text_encoder(tokenizer_path), 0, 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in chunks(texts, SEGMENT_CHARS):
                ids, lengths = encoder.encode(texts[part])
                yield pd.DataFrame({
                    "part": [int(batch["part"].iloc[0])],
                    "segment": [segment],
                    "before": [before],
                    "doc_ids": [[None if pd.isna(d) else int(d) for d in batch["doc_id"].iloc[part]]],
                    "lengths": [lengths],
                    "n_ids": [len(ids)],
                    "payload": [pack_ids(ids)],
                })
                segment, before = segment + 1, before + len(ids)

    return write


def _lengths(tokenizer_path: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in chunks(texts, SEGMENT_CHARS):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "n_tokens": encoder.encode(texts[part])[1]})

    return count


def encoded_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)`` of every document as token files of ``docs`` store it, the end id included.

    Nothing is shuffled or written.  Null texts and ids and ``tokenizer_path`` are as for ``write_token_files``.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_lengths(tokenizer_path), "doc_id long, n_tokens long")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode every text, add the end id, and write the ids to ``path`` in ascending order of ``doc_id``.

    Null texts count as empty and hold the end id alone; null ids come first; rows
    with the same id are written each.  ``tokenizer_path`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, and must exist on
    all machines.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInPandas(_segments(tokenizer_path), _FILES).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids, lengths = unpack_ids(row.payload).astype("<u4"), np.asarray(row.lengths, np.int64)
            ends = np.cumsum(lengths)
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"),
                "start": row.first + ends - lengths,
                "n_tokens": lengths,
                "ids_crc32": [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends.tolist(), lengths.tolist())],
            })


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Segments of token files with ``first``, the number of ids before each one.

    A segment knows the ids before it in its part.  Only the totals of the parts, one
    small row for each task that wrote, are added up and sent to all readers.
    """
    files = spark.read.schema(_FILES).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return files.join(F.broadcast(starts), "part").withColumn("first", F.col("start") + F.col("before"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ``(doc_id, start, n_tokens, ids_crc32)``, computed from the unpacked ids."""
    return read_token_files(spark, path).select("doc_ids", "lengths", "first", "payload").mapInPandas(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
