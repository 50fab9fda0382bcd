"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds word stems that labelled toxic documents use and others don't.
A trie of them is intersected with Levenshtein automata: a state is the set of
trie nodes reachable by the letters read so far with the edits spent, and states
are made once and kept, so reading a word costs one look-up a letter and most
words leave the automaton after a few.

Each hit is seen in its window of words: beside other hits it counts as abuse,
between quotation marks as quotation.  A logistic model weighs these counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from weft.llm.tables import small_batches, stored

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 5_000
SHORTEST_STEM, LONGEST_STEM = 4, 16
WINDOW = 10

_WORD = re.compile(r"\w+")
_QUOTES = frozenset("\"'«»“”„‘’‹›")
#: Distinct words after which a task forgets them and the automaton's states.
_MEMO = 100_000


class FuzzyLexicon:
    """Finds words that begin with a stem, exactly (2), with one edit (1) or not at all (0).

    Stems of five letters or more allow the edit, but not in their first letter.
    """

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [-1]
        for stem in stems:
            node = 0
            for c in stem:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(-1)
                node = self.children[node][c]
            self.ends[node] = int(len(stem) >= 5)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.found: list[int] = []
        self.start = self._state(frozenset({(0, 0)}))

    def _state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.moves.append({})
            whole = max((2 - e for n, e in nodes if self.ends[n] >= e), default=0)
            cut = any(self.ends[child] > 0 for n, e in nodes if n and not e for child in self.children[n].values())
            self.found.append(max(whole, int(cut)))
        return self.states[nodes]

    def _move(self, state: int, c: str) -> int:
        out = set()
        for node, edits in self.sets[state]:
            if c in self.children[node]:
                out.add((self.children[node][c], edits))
            if node and not edits:
                out.add((node, 1))
                for child in self.children[node].values():
                    out.add((child, 1))
                    if c in self.children[child]:
                        out.add((self.children[child][c], 1))
        out = {(n, e) for n, e in out if not e or (n, 0) not in out}
        self.moves[state][c] = to = self._state(frozenset(out)) if out else -1
        return to

    def look_up(self, word: str) -> int:
        state, best = self.start, 0
        for c in word:
            moves = self.moves[state]
            state = moves[c] if c in moves else self._move(state, c)
            if state < 0:
                break
            if self.found[state] > best:
                best = self.found[state]
                if best == 2:
                    break
        return best


@dataclass
class ToxicityModel:
    """A lexicon with the weights of what is counted around its hits; ``score`` gives 0 to 1."""

    stems: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 2.0, 0.5, 1.0, -1.0]))

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "weights": self.weights}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, then the logs of exact hits, misspelled hits, hits near others and quoted hits, each plus one."""
        if not hasattr(self, "lexicon") or len(self.memo) > _MEMO:
            self.lexicon, self.memo = FuzzyLexicon(self.stems), {}
        memo, look_up = self.memo, self.lexicon.look_up
        out = np.zeros((len(texts), 5))
        for row, text in enumerate(texts):
            text = (text or "").lower()
            words = _WORD.findall(text)
            for w in set(words).difference(memo):
                memo[w] = look_up(w)
            kinds = [memo[w] for w in words]
            hits = [i for i, kind in enumerate(kinds) if kind]
            if hits:
                near = sum(b - a <= WINDOW for a, b in zip(hits, hits[1:]))
                quoted = self._quoted(text, set(hits)) if not _QUOTES.isdisjoint(text) else 0
                out[row, 1:] = [sum(kinds[i] == 2 for i in hits), sum(kinds[i] == 1 for i in hits), near, quoted]
        out[:, 1:] = np.log1p(out[:, 1:])
        out[:, 0] = 1
        return out

    @staticmethod
    def _quoted(text: str, hits: set[int]) -> int:
        """Hits with a quotation mark both before and behind them within the window."""
        marks, spots = [], []
        for i, m in enumerate(re.finditer(r"\w+|[\"'«»“”„‘’‹›]", text)):
            if m[0] in _QUOTES:
                marks.append(i - len(marks))
            elif i - len(marks) in hits:
                spots.append(i - len(marks))
        at = np.array(marks)
        return sum(bool(((at <= s) & (at > s - WINDOW)).any() and ((at > s) & (at <= s + WINDOW)).any()) for s in spots)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression with a small ridge penalty, by Newton's method."""
        w = np.zeros(features.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-features @ w))
            slope = features.T @ (p - toxic) + 0.1 * w
            curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
            w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
        self.weights = w


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            count = Counter()
            for text in texts:
                count.update({w[:n] for w in set(_WORD.findall(text.lower())) for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)})
            yield pd.DataFrame({"stem": list(count), "toxic": toxic, "n": list(count.values())})


def _lexicon(counts: DataFrame, sizes: dict[int, int]) -> list[str]:
    """The stems most typical of toxic documents, each in at least 1 % of them; of stems that begin alike the most telling stays."""
    by_class = counts.groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    bad = (F.col("bad") + 0.1) / (sizes[1] + 1)
    good = (F.col("good") + 0.1) / (sizes[0] + 1)
    typical = by_class.where((F.col("bad") >= max(5, sizes[1] // 100)) & (bad > 20 * good)).withColumn("weight", F.col("bad") * F.log(bad / good))
    rows = typical.orderBy(F.desc("weight"), F.desc(F.length("stem")), "stem").collect()
    chosen: set[str] = set()
    begins: set[str] = set()
    for r in rows:
        own = {r.stem[:n] for n in range(SHORTEST_STEM, len(r.stem) + 1)}
        if r.stem not in begins and chosen.isdisjoint(own):
            chosen.add(r.stem)
            begins |= own
    return sorted(chosen)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a lexicon and its weights from ``labels(doc_id, toxic)`` of documents.

    At most ``SAMPLE_PER_CLASS`` documents of each class are read, chosen by a hash
    of their ids.  Null labels, ids and texts are ignored; without labels of both
    classes the lexicon is empty and all scores are low.  Scores allow for how common
    toxic documents are among all labelled ones, not only in the sample.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    chosen = stored(some[0].union(some[1]), "labelled")
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text"]), "sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([])
    counts = sample.repartition(16).mapInPandas(_stem_counts, "stem string, toxic int, n long")
    model = ToxicityModel(_lexicon(counts, sizes))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.features(batch["text"].tolist()), columns=list("abcde")).assign(toxic=batch["toxic"].to_numpy())

    rows = sample.mapInPandas(features, "a double, b double, c double, d double, e double, toxic int").toPandas().to_numpy(float)
    model.fit(rows[:, :-1], rows[:, -1])
    # The sample holds a larger share of the rarer class: put the real odds back.
    labelled = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    model.weights[0] += np.log(max(labelled[1], SAMPLE_PER_CLASS) / max(labelled[0], SAMPLE_PER_CLASS))
    return model


def toxicity(text: str, model: ToxicityModel, docs: DataFrame) -> Column:
    """Score of the column ``text`` of ``docs``, from 0 to 1; a null text counts as empty."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _scorer(shared)(F.col(text))


def _scorer(model: Broadcast):
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(texts.tolist()))

    return score
