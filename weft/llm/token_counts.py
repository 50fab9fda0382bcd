"""Counting word pieces without making them.

Greedy longest-match pieces of a word come from one pass over its bytes through
an automaton: the vocabulary's trie, where every node has a failure link to the
state after the pieces that must end before the next byte, and the number of
those pieces.  Following a link adds its number, so the count is there when the
word ends and takes time linear in its length.

Method: X. Song et al., "Fast WordPiece Tokenization", 2021.
"""

from __future__ import annotations

import os
from collections import deque

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from weft.llm.tables import small_batches

#: Distinct words whose counts a task remembers at a time.
_MEMO = 200_000


def byte_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file as bytes; a word's first piece begins with a blank."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return [bytes(to_byte[c] for c in piece) for piece in sorted(pieces) if all(c in to_byte for c in piece)]


class PieceCounter:
    """Counts the greedy longest-match pieces of words; single bytes are always pieces."""

    def __init__(self, vocabulary: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for b in piece:
                if b not in self.next[node]:
                    self.next[node][b] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][b]
            whole[node] = node > 0
        self.fail, self.popped = [0] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for b, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.popped[node] = 1
                    continue
                state, popped = self.fail[parent], self.popped[parent]
                while b not in self.next[state]:
                    popped += self.popped[state]
                    state = self.fail[state]
                self.fail[node], self.popped[node] = self.next[state][b], popped
        self.memo: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        state = total = 0
        for b in word:
            while b not in self.next[state]:
                total += self.popped[state]
                state = self.fail[state]
            state = self.next[state][b]
        while state:
            total += self.popped[state]
            state = self.fail[state]
        return total

    def count_text(self, text: str | None) -> int:
        """Pieces of all words between ASCII spaces, each read with a blank before it."""
        words = (text or "").encode("utf-8", "replace").split()
        memo = self.memo
        for w in set(words).difference(memo):
            memo[w] = self.count(b" " + w)
        total = sum(map(memo.__getitem__, words))
        if len(memo) > _MEMO:
            memo.clear()
        return total


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_count(spark: SparkSession, text: str, vocabulary: str | None = None) -> Column:
    """Number of word pieces in the column ``text``: 0 for null, empty and blank texts.

    ``vocabulary`` is the path of a byte-level vocabulary file on the driver, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    small_batches(spark)
    counter = PieceCounter(byte_vocabulary(vocabulary or default_vocabulary()))
    return _counter(spark.sparkContext.broadcast(counter))(F.col(text))


def _counter(counter: Broadcast):
    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.count_text(t) for t in texts], dtype="int64")

    return count
