"""License matches, periodic runs and whitening, against plain versions of the same rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from weft.llm import jobs, licenses, periodic_runs, whitening

ODD_TEXTS = [None, "", " \n\t ", "one", "é😀 ß İ", "x" * 60_000, "word " * 9_000]


def documents(spark, texts):
    """Documents with repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, words string").repartition(3)


def split(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_license_phrases_and_notices(spark):
    random.seed(3)
    filler = ["lorem", "by", "license", "the", "rights", "cc", "general", "public", "reserved", "all"]
    texts = ODD_TEXTS + [" ".join(random.choices(filler, k=random.randint(1, 400))) for _ in range(60)]
    texts += ["CC-BY; cc\nby  ALL RIGHTS   reserved", "cK by", "cc by " * 700]
    notice = next(iter(licenses.NOTICES)).split()
    for n in (0, 5, 20):
        changed = [w if i >= n else "zz" for i, w in enumerate(notice)]
        texts.append("lorem " * 130 + " ".join(changed) + " ipsum" * 50)
    rows = licenses.license_matches(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = split(texts[row.doc_id])
        assert row.n_words == len(words)
        phrases = {(i, p) for p in licenses.BASE_PHRASES | licenses.MORE_PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
        assert {(m.start, m.phrase) for m in row.matches if m.phrase} == phrases
        for text, label in licenses.NOTICES.items():
            own = set(split(text))
            step = max(licenses.LEAST_STEP, 1 << (len(split(text)) - 1).bit_length())
            blocks = {i for i in range(0, len(words), step) if len(own & set(words[i:i + 2 * step])) >= licenses.MIN_SHARE * len(own)}
            assert blocks <= {m.start for m in row.matches if not m.phrase and m.label == label}
    by_id = {r.doc_id: r for r in rows}
    assert [any(m.label == "mit" for m in by_id[len(texts) - k].matches) for k in (3, 2, 1)] == [True, True, False]
    assert licenses.license_matches(documents(spark, texts).limit(0)).count() == 0


def plain_runs(words: list, least: int) -> list[tuple]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [6, 24])
def test_periodic_runs_equal_a_plain_search(spark, least):
    random.seed(7)
    texts = [t for t in ODD_TEXTS if not t or len(t) < 100] + ["a " * 70 + "b", "a b " * 20 + "c " + "a b " * 20 + "c"]
    texts += [" ".join(["a"] * 40 + ["b"] + ["a"] * 40 + ["b"]) * 4, " ".join((["a"] * 10 + ["b"]) * 9)]
    for _ in range(300):
        words = [random.choice("abc" if random.random() < 0.5 else "abcdefghijklmnop") for _ in range(random.randint(3, 150))]
        for _ in range(random.randint(0, 3)):
            a, p, e = random.randrange(len(words)), random.randint(1, len(words) // 3), random.randint(0, len(words))
            for i in range(a, e):
                words[i] = words[a + (i - a) % p]
        texts.append("\n ".join(words))
    rows = periodic_runs.periodic_runs(documents(spark, texts), least).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        want = plain_runs(words, least)
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_periodic_runs_of_a_long_text_and_an_empty_table(spark):
    docs = documents(spark, ["word " * 200_000 + "end"])
    assert [tuple(r) for r in periodic_runs.periodic_runs(docs).first().runs] == [(0, 200_000, 1)]
    assert jobs.run_report(docs.limit(0)).count() == 0


def test_rank_one_updates_with_equal_eigenvalues_and_repeated_vectors():
    rng = np.random.default_rng(2)
    added = np.vstack([np.eye(12)[:5], np.eye(12)[:5], rng.normal(size=(30, 12)), np.ones((9, 12)), np.zeros((2, 12)), 1e-9 * rng.normal(size=(3, 12))])
    basis, spectrum = np.empty((12, 0)), np.empty(0)
    for v in added:
        basis, spectrum = whitening.add_rank_one(basis, spectrum, v)
        assert np.abs(basis.T @ basis - np.eye(basis.shape[1])).max() < 1e-12
        assert (np.diff(spectrum) >= 0).all()
    assert np.abs(basis * spectrum @ basis.T - added.T @ added).max() < 1e-11


def test_whitening_equals_a_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_TASK", 20)
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 10)) * np.arange(1, 11) * 50).astype(int) + 100_000
    x[300:500] = x[300]
    rows = [(i, [int(c) for c in v], "a") for i, v in enumerate(x)]
    odd = [(-1, None, "a"), (-2, [1, None], "a"), (-3, [], "a"), (-4, [1, 2, 3], "a")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, deviation string")
    got = jobs.whitened_components(table).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 700 * 8
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(-1, 8)) - np.abs(want)).max() < 1e-9
    assert np.allclose(got.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-12)
    assert got.identity_error.max() < 1e-10 and got.n.unique().tolist() == [700]
    assert (got.deviation.to_numpy()[::8] == ((700 * x - x.sum(0)) ** 2).sum(1)).all()


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, vector array<long>")
    assert jobs.whitened_components(table).count() == 0
    assert jobs.whitened_components(table.limit(0)).count() == 0
    assert jobs.whitened_components(table.limit(1)).count() == 0


def test_non_finite_vectors_are_left_out(spark):
    rows = [(i, [float(i), float(i % 3)]) for i in range(9)] + [(10, [float("nan"), 1.0]), (11, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    kept = whitening.usable_vectors(table, "vector")
    assert kept.count() == 9
    model = whitening.fit_whitening(kept, "vector")
    assert model.n == 9 and whitening.identity_error(kept, "vector", model) < 1e-12
