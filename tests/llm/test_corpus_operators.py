"""Operators that compare documents with others, on small made-up corpora with known answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from weft.llm import benchmark_leaks, line_runs, near_duplicates, packing, token_files, toxicity
from weft.llm.words import occurrences, shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "extra") for i, t in texts.items()], SCHEMA)


def changed(text: list[str], *places: int) -> str:
    return " ".join("new" if i in places else w for i, w in enumerate(text))


def test_signatures_estimate_weighted_similarity():
    text = words(1, 500)
    hashes, counts = shingles([" ".join(text), " ".join(text[:440]), "", "one"], 5)
    signatures = near_duplicates.dart_signatures(occurrences(hashes, counts), counts, 4096)
    assert abs((signatures[0] == signatures[1]).mean() - 436 / 496) < 0.03
    assert not signatures[2].any() and signatures[3].all()


def test_near_duplicates_are_grouped_and_one_stays(spark):
    a, b = words(2, 300), words(3, 300)
    texts = {10: " ".join(a), 11: changed(a, 50), 12: " ".join(a).upper(), 13: changed(a, 50, 200), 20: " ".join(b), 21: " ".join(b),
             30: " ".join(a[:150] + b[:150]), 40: "", 41: None, 50: "short text", 51: "short text"}
    texts |= {100 + i: changed(a, 10, 20 + i) for i in range(60)}
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 30")).union(spark.createDataFrame([(None, "no id", None, None, None, None)], SCHEMA))
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: 10 if i in (10, 11, 12, 13) or i >= 100 else i // 10 * 10 for i in texts}
    kept = near_duplicates.one_of_each(docs)
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 10, 20, 30, 40, 50] and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_in_a_family_of_one_template(spark, monkeypatch):
    """Made-up texts of one template, unlike one another but for copies with further changes."""
    rng, template = random.Random(4), words(4, 300)
    texts: dict = {}
    for i in range(200):
        text = list(template)
        for at in rng.sample(range(300), 6):
            text[at] = f"own{i}at{at}"
        texts[i] = " ".join(text)
        if i % 4 == 0:
            for at in rng.sample(range(300), 5):
                text[at] = f"later{i}at{at}"
            texts[1000 + i] = " ".join(text)
    hashes, counts = shingles([*texts.values()], 5)
    sets = dict(zip(texts, map(set, np.split(occurrences(hashes, counts), np.cumsum(counts)[:-1]))))
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert len(set(group.values())) > 20
    for most in (near_duplicates.SHINGLES_PER_TASK, 20_000):
        monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", most)
        assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()} == group


def plain_repeated_lines(texts: dict, min_words: int) -> set:
    """Lines in any run of enough words that occurs earlier, by trying all runs."""
    lines = {i: [(n, x.strip()) for n, x in enumerate((t or "").split("\n")) if x.split()] for i, t in sorted(texts.items())}
    seen, gone = set(), set()
    for i, own in lines.items():
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(x for _, x in own[start:end])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone |= {(i, n) for n, _ in own[start:end]}
                    seen.add(run)
    return gone


@pytest.mark.parametrize("seed", range(3))
def test_repeated_runs_equal_trying_all_runs(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(words(s, rng.randint(1, 9))) for s in range(12)]
    texts = {i: "\n".join(rng.choice([*pool, "", f"own line {i} {rng.random()}"]) for _ in range(rng.randint(0, 14))) for i in range(25)} | {90: None, 91: ""}
    gone = plain_repeated_lines(texts, 12)
    result = {r.doc_id: r for r in line_runs.without_repeated_runs(table(spark, texts), 12).collect()}
    assert len(gone) > 5
    for i, t in texts.items():
        assert result[i].text == (None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone))
        assert result[i].removed_lines == sum(g[0] == i for g in gone)


def test_a_filter_on_shortened_texts_does_not_shorten_them_twice(spark, capsys):
    shared = " ".join(words(31, 60))
    docs = table(spark, {1: shared, 2: shared + "\nown words", 3: shared})
    kept = line_runs.without_repeated_runs(docs).where("text <> ''")
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [_without_lines") == 1
    assert {r.doc_id: r.text for r in kept.collect()} == {1: shared, 2: "own words"}


def test_benchmark_items_are_found_with_edits(spark):
    item, other = " ".join(words(5, 40)), " ".join(words(6, 40))
    edited = item[:50] + "x" + item[52:120] + item[122:]
    around = " ".join(words(7, 200))
    docs = table(spark, {1: around, 2: f"{around} {item.upper()} {around}", 3: f"é😀 {edited}", 4: item[: len(item) // 2], 5: None, 6: "", 7: f"{item}\n{item} {other}"})
    benchmark = spark.createDataFrame([(1, item, 0), (2, other, 0), (3, None, 0), (4, "tiny", 0), (1, item, 0)], "item_id long, text string, doc_id int")
    found = sorted((r.doc_id, r.item_id, r.start, r.edits) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect())
    n = len(item)
    assert found == [(2, 1, len(around) + 1, 0), (3, 1, 3, 4), (7, 1, 0, 0), (7, 1, n + 1, 0), (7, 2, 2 * n + 2, 0)]
    assert [r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).orderBy("doc_id").collect()] == [1, 4, 5, 6]
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` most like it, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_altered_items_are_found_as_plain_edit_distance_says():
    rng, seen = random.Random(4), set()
    items = [" ".join(words(50 + i, 14)) for i in range(6)]
    index = benchmark_leaks.LeakIndex(list(enumerate(items)))
    for case in range(60):
        i = case % len(items)
        letters = list(items[i])
        for _ in range(rng.randint(0, len(letters) // 7)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
        text = " ".join(words(case, 8)) + " " + "".join(letters) + " " + " ".join(words(case + 99, 8))
        edits = fewest_edits(items[i], text)
        allowed = edits <= benchmark_leaks.edit_budget(len(items[i]))
        assert [m[3] for m in index.search([text])[0] if m[0] == i] == [edits] * allowed
        seen.add(allowed)
    assert seen == {True, False}


@pytest.mark.parametrize("exchanged", [1, 2])
def test_items_with_exchanged_words_are_found(exchanged):
    for seed in range(20):
        item = words(300 + seed, 30)
        altered = list(item)
        for n in range(exchanged):
            altered[7 + 12 * n] = "other"
        assert len(benchmark_leaks.LeakIndex([(1, " ".join(item))]).search([" ".join(altered)])[0]) == 1


def test_items_in_many_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 300)
    items = {i: " ".join(words(70 + i, 20)) for i in range(6)}
    docs = table(spark, {i: f"before {t} behind" for i, t in items.items() if i != 4} | {9: "nothing of that kind"})
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()) == [(i, i) for i in (0, 1, 2, 3, 5)]
    assert [r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()] == [9]


def test_packing_fills_sequences():
    rng = random.Random(3)
    lengths = [rng.randint(50, 3000) for _ in range(3000)]
    _, sizes = packing.best_fit(lengths)
    assert sum(lengths) > 0.98 * sum(sizes)


def test_packing_holds_every_token_once(spark):
    rng = random.Random(1)
    lengths = [(i % 200, rng.choice([0, 5, 300, 700, 9000, 20000])) for i in range(300)] + [(None, 7), (5, None), (6, -3)]
    rows = packing.pack_sequences(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).collect()
    assert sum(r.n_tokens for r in rows) == sum(n for _, n in lengths if n and n > 0)
    bins: dict = {}
    for r in rows:
        bins.setdefault((r.bin_id, r.capacity), []).append((r.position, r.n_tokens))
    for (_, capacity), parts in bins.items():
        end = 0
        for position, n in sorted(parts):
            assert position == end
            end += n
        assert capacity == min(s for s in packing.SIZES if s >= end)
    assert len({b for b, _ in bins}) == len(bins)


def test_one_edit_is_found_as_plain_edit_distance_says():
    stems = ["grumbl", "snark", "oaf"]
    lexicon = toxicity.FuzzyLexicon(stems)

    def near(word: str, stem: str) -> bool:
        row = np.arange(len(word) + 1)
        for i, c in enumerate(stem, 1):
            new = [i]
            for j, d in enumerate(word, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = np.array(new)
        return word[:1] == stem[:1] and row.min() <= 1

    rng = random.Random(2)
    for _ in range(3000):
        word = list(rng.choice(stems) + rng.choice(["", "er", "s"]))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        word = "".join(word)
        want = 2 if any(word.startswith(s) for s in stems) else int(any(near(word, s) for s in stems if len(s) >= 5))
        assert lexicon.look_up(word) == want, word


def corpus(spark):
    """Made-up documents: every fifth is abusive in invented words."""
    texts = {i: " ".join(words(1000 + i, 80) + ["zogrumble", "zosnarky"] * (i % 5 == 0)) for i in range(200)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in texts], "doc_id long, toxic int, text int")
    return texts, labels


def test_lexicon_holds_every_typical_word(spark):
    terms = [f"{a}{b}{c}{d}word" for a in "abcde" for b in "abcde" for c in "abcde" for d in "abcde"]
    counts = [(w[:n], 1, 10 + i) for i, w in enumerate(terms) for n in range(4, 9)]
    assert toxicity._lexicon(spark.createDataFrame(counts, "stem string, toxic int, n long"), {0: 1000, 1: 1000}) == terms


def test_toxicity_of_documents_not_learned_from(spark):
    texts, labels = corpus(spark)
    docs = table(spark, texts | {300: None, 301: "", 302: "a zogrumbel zosnarkey thing", 303: "plain words"})
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 150"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity("text", model, docs).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(150, 200))
    assert max(scores[300], scores[301], scores[303]) < 0.5 and scores[302] > scores[303]
    assert toxicity.train_toxicity(docs, labels.limit(0)).score(["anything", None]).max() < 0.5


def test_scores_allow_for_how_common_toxic_documents_are(spark, monkeypatch):
    # Made-up documents: a tenth is abusive, mostly in an invented word that some clean ones use too.
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 90)
    texts = {i: " ".join(words(i, 20) + ["zogrumble"] * (i % 100 != 0 if i % 10 == 0 else i % 50 == 1)) for i in range(1000)}
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in texts], "doc_id long, toxic int")
    scores = toxicity.train_toxicity(table(spark, texts), labels).score(list(texts.values()))
    assert 0.06 < scores.mean() < 0.14


def test_pipeline_stages_keep_clean_documents(spark, scratch):
    texts, labels = corpus(spark)
    clean = {i: t for i, t in texts.items() if i % 5}
    item, passage = " ".join(words(5, 40)), " ".join(words(8, 60))
    texts |= {400: changed(words(1001, 80), 7), 401: " ".join(words(9, 90)) + " " + item, 402: f"{passage}\n" + " ".join(words(11, 70)), 403: " ".join(words(12, 70)) + f"\n{passage}"}
    table(spark, texts).drop("rank").write.parquet(f"{scratch}/documents.parquet")
    labels.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {*clean, 402, 403}
    token_files.write_token_files(table(spark, {r.doc_id: texts[r.doc_id] for r in rows if r.doc_id != 403}), f"{scratch}/ids")
    in_files = {r.doc_id: r.n_tokens for r in token_files.token_file_index(spark, f"{scratch}/ids").collect()}
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id != 403} == in_files  # 403 lost its passage


def test_pipeline_stages_take_odd_rows_and_column_names(spark, scratch):
    # Made-up texts: a passage of over 50 words that several documents share, and odd rows.
    passage = "\n".join(f"line {n} of a passage that some documents have in common" for n in range(8))
    texts = [None, "", " \n ", passage, f"own words first\n{passage}", f"{passage}\nown words last", "x" * 50_000, "a short text", "a short text"]
    rows = [(i, t, len(t or ""), i, f"g{i}", -i, [i]) for i, t in enumerate(texts)]
    rows += rows[3:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, doc_key long, gone string, removed_lines int, row array<long>")
    benchmark = [(1, "one item of a benchmark that no document of this table holds at all, long enough to search for")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_repeated_passages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        kept = kept.collect()
        assert {r.doc_id for r in kept} >= {0, 3, 6}
        assert all((r.doc_key, r.gone, r.removed_lines, r.row) == (r.doc_id, f"g{r.doc_id}", -r.doc_id, [r.doc_id]) for r in kept)
        assert stage(spark, docs.limit(0), scratch).count() == 0
    shorter = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, scratch).collect()}
    assert (shorter[4].text, shorter[5].text, shorter[4].n_chars) == ("own words first", "own words last", 15)
    assert corpus_pipeline.pack(spark, docs, scratch).count() > 0
