"""Quality rules on repetition: how much of a text lies inside duplicated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from weft.llm.tables import small_batches

MIN_WORDS = 50
#: Largest share of a text's characters that may lie in later copies of its own n-grams, by words in the n-gram.
MAX_COVERED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for whole lines.
MAX_LINES_COVERED = 0.20

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered double, lines_covered double"
)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are later copies."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def _inside(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """The words of ``n`` that lie in a window of ``size`` words at one of the flagged starts."""
    edge = np.zeros(n + 1, np.int64)
    edge[: len(starts)] += starts
    edge[size : size + len(starts)] -= starts
    return np.cumsum(edge[:n]) > 0


def repetition_report(text: str | None) -> tuple:
    """The values of ``REPORT`` for one text; words lie between ASCII spaces.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or
    more.  ``covered`` is the largest share of characters in later copies of longer
    n-grams relative to its limit, so above 1 it fails, as ``lines_covered`` does.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    word_chars = len(text) - len(data) + len(data.translate(None, _SPACES))
    seen, copies, copied_chars = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            if line in seen:
                copies += 1
                copied_chars += len(line)
            seen.add(line)
    lines_covered = copied_chars / max(1, len(text)) / MAX_LINES_COVERED

    repeat_words, covered = 0, 0.0
    if n > 3:
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        pairs = ids[:-1] * len(number) + ids[1:]
        if len(number) > 2_000_000:
            pairs = np.unique(pairs, return_inverse=True)[1]
        repeated, _ = _repeats(pairs[:-1] * len(number) + ids[2:])
        if repeated.any():
            repeat_words = int(_inside(repeated, 3, n).sum())
            chars = np.array([len(w.decode("utf-8", "replace")) for w in words])
            value = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
            rolling = value
            for size in range(2, min(max(MAX_COVERED), n) + 1):
                rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint64(29))) * _BASE + value[size - 1 :]
                if size in MAX_COVERED:
                    _, later = _repeats(rolling)
                    if not later.any():
                        break
                    covered = max(covered, chars[_inside(later, size, n)].sum() / word_chars / MAX_COVERED[size])
    failed = n < MIN_WORDS or 100 * repeat_words > 50 * n
    kept = not failed and covered <= 1 and lines_covered <= 1
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return n, word_chars, symbols, copies, repeat_words, failed, kept, float(covered), float(lines_covered)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    for batch in batches:
        report = pd.DataFrame([repetition_report(t) for t in batch["text"]], columns=names)
        report.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield report


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Apply the rules to every text: one row per document with ``doc_id`` and the columns of ``REPORT``.

    A text is kept if it has at least 50 words, at most half of them in repeated
    three-word windows, and no more characters in later copies of its longer
    n-grams and lines than the limits allow.  A null text counts as empty, so it
    fails.  Repeated rows get a row each; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(_reports, f"doc_id long, {REPORT}")
