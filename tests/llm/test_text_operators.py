"""Operators that treat each document by itself, against plain versions of the same rules.

All texts, names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm import chat_format, personal_data, repetition, token_counts, token_files

ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b a b a b a b", "é😀 naïve ß İstanbul", "x" * 60_000, "word " * 9_000,
    "ann@site.org, +1 (654) 555-9716; 10.0.0.256 10.0.0.7 4539 1488 0343 6467\nann@site.org",
    "a@b.c_x@d.e 1.2.3.4.5.6.7.8 @@a@b a@b@c.d..e@f.g-", "1" * 30_000, "+1" + " " * 20_000,
]


def documents(spark, texts=ODD_TEXTS):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_piece_counts_equal_greedy_matching(spark):
    pieces = set(token_counts.byte_vocabulary(vocabulary_path())) | {bytes([b]) for b in range(256)}

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[max(i for i in range(1, min(len(word), 130) + 1) if word[:i] in pieces):]
            n += 1
        return n

    texts = [t for t in ODD_TEXTS if not t or len(t) < 10_000] + ["unbelievably untokenizable internationalization's", "ab" * 300]
    got = {r.doc_id: r.n for r in documents(spark, texts).select("doc_id", token_counts.token_count(spark, "text").alias("n")).collect()}
    assert got == {i: sum(greedy(b" " + w) for w in (t or "").encode().split()) for i, t in enumerate(texts)}


def plain_repeats(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_repetition_counts_and_verdict(spark):
    prose = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"again{i}" for i in range(40))
    texts = [*ODD_TEXTS, prose, prose + "\n" + passage + "\n" + passage + "\n" + passage, "a\n#b\na\n \n a\x0bb|c"]
    rows = {r.doc_id: r for r in repetition.repetition_rules(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_repeats(t), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert rows[len(ODD_TEXTS)].kept and not rows[len(ODD_TEXTS) + 1].kept and not rows[len(ODD_TEXTS) + 1].base_failed


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> str:
    def valid(kind: str, value: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", value)]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind != "phone" or 9 <= len(digits) <= 15

    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN_PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_personal_data_matches_plain_patterns(spark):
    found = personal_data.personal_spans(documents(spark)).select("doc_id", personal_data.span_text(F.col("base")).alias("base")).collect()
    assert {r.doc_id: r.base for r in found} == {i: plain_spans(t) for i, t in enumerate(ODD_TEXTS)}
    assert personal_data.personal_spans(documents(spark, [])).count() == 0


def test_terms_that_reveal_an_address_become_spans(spark):
    texts = [f"report {i} names Quillon near q@site.org today" for i in range(4)] + [f"report {i} names nobody near the site today" for i in range(40)]
    rows = personal_data.personal_spans(documents(spark, texts)).join(documents(spark, texts), "doc_id")
    shown = {r.doc_id: r.t for r in rows.select("doc_id", personal_data.generalised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert shown[2] == "report 2 names <term> near <email> today"
    assert shown[10] == texts[10]


def test_terms_reveal_an_address_of_one_document_and_copies_count_once(spark):
    # Made-up names and addresses.
    named = ["Quillon and Marlow wrote from q@site.org today"] * 5 + ["Zorvex wrote from z@site.org today"]
    texts = [*named, "Marlow wrote today", *(f"somebody wrote report {i} today" for i in range(300))]
    rows = personal_data.personal_spans(documents(spark, texts)).join(documents(spark, texts), "doc_id")
    shown = {r.doc_id: r.t for r in rows.select("doc_id", personal_data.generalised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert len(shown) == len(texts) and shown[5] == "<term> wrote from <email> today"
    assert {shown[i] for i in range(5)} == {"<term> <term> Marlow wrote from <email> today"}
    assert shown[6] == texts[6]


def test_disclosing_terms_equal_a_plain_count(spark):
    # Made-up texts: common and rare words around made-up addresses, some of them far away.
    random.seed(11)
    common, rare = [f"word{c}" for c in "abcdefgh"], [f"rare{a}{b}{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    texts = []
    for i in range(150):
        text = [random.choice(rare if random.random() < 0.1 else common) for _ in range(random.randint(1, 40))]
        for _ in range(random.choice([0, 0, 1, 3])):
            text.insert(random.randint(0, len(text)), f"box{random.randint(1, 60)}@site{random.randint(1, 3)}.org")
        texts.append(" ".join(text))
    texts += texts[:20]
    own = {t: [m.span() for m in re.finditer(r"\S+@\S+", t)] for t in set(texts)}
    words = {t: [m for m in re.finditer(r"[a-z]+", t) if not any(s < m.end() and m.start() < e for s, e in own[t])] for t in own}
    n_term = Counter(w for t in own for w in set(re.findall(r"[a-z]+", t)))
    n_entity, n_both, beside = Counter(), Counter(), {}
    for t, spans in own.items():
        beside[t] = {(t[s:e], m[0]) for s, e in spans for m in words[t] if min(abs(m.start() - s), abs(m.start() - e)) <= personal_data.NEAR}
        n_entity.update({t[s:e] for s, e in spans})
        n_both.update(beside[t])

    def telling(entity: str, term: str) -> bool:
        usual, prior = n_term[term] / len(own), personal_data.PRIOR_DOCUMENTS
        share = (n_both[entity, term] + prior * usual) / (n_entity[entity] + prior)
        return np.log2(share / usual) > personal_data.MAX_DISCLOSED * np.log2(len(own) / n_entity[entity])

    found = personal_data.personal_spans(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    shown = 0
    for row in found:
        t = texts[row.doc_id]
        terms = {term for entity, term in beside[t] if telling(entity, term)}
        got = [(s.start, s.end) for s in row.spans if personal_data.KINDS[s.kind] == "term"]
        assert got == [m.span() for m in words[t] if m[0] in terms]
        shown += len(got)
    assert shown > 20


def test_conversations_read_back_unchanged(spark):
    mark = "\\### Assistant: </turn>\n</part> \\t :\n ok"
    rows = [
        (1, 1, "assistant", mark), (1, 0, "user", mark), (2, 0, "user", None), (2, 1, "user", "more\\"), (2, 2, "assistant", "a"),
        (2, 3, "assistant", ""), (None, 0, None, "x"), (3, None, "user", "late"), (3, 0, "user", "late"), (3, 0, "user", "late"),
    ]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    made = chat_format.format_conversations(table)
    read = made.select("conv_id", chat_format.turns(chat_format.formatted_text()).alias("turns"), chat_format.loss_text().alias("loss")).collect()
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read}
    assert got == {
        1: ([("user", mark), ("assistant", mark)], mark),
        2: ([("user", ""), ("user", "more\\"), ("assistant", "a"), ("assistant", "")], "a"),
        3: ([("user", "late")] * 3, ""),
        None: ([("", "x")], ""),
    }
    assert chat_format.format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [[5], [0] * 300, [7] * 127 + [2**32 - 1], range(1000), np.random.default_rng(1).integers(0, 2**32, 700)])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(packed) == ids).all()
    assert (token_files.unpack_ids(packed, 100, 260) == ids[100:260]).all()


def test_token_files_hold_every_document_in_order(spark, scratch):
    texts = [*ODD_TEXTS, "  two  blanks \n and\n\nlines  ", "it's 'll 12 34"]
    table = documents(spark, texts).union(documents(spark, ["same id"]))
    token_files.write_token_files(table, f"{scratch}/ids")
    got = [tuple(r) for r in token_files.token_file_index(spark, f"{scratch}/ids").orderBy("start").collect()]
    tokenizer, want, start = Tokenizer.from_file(vocabulary_path()), [], 0
    for i, t in sorted([*enumerate(texts), (0, "same id")], key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "_MEMO", 200)
    encoder = token_files.TextEncoder(vocabulary_path())
    random.seed(8)
    parts = ["<|endoftext|>", "<|", "|>", "endoftext", "'s", "'", "s", "re", " ", "\n", "\xa0", "\u3000", "é", "漢", "a", "Z", ".", "-", "12", "@", "_", "\u0301", "\x7f", "\x00"]
    for _ in range(5):
        texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(600)]
        ids, lengths = encoder.encode(texts)
        want = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, token_files.END_ID] for t in texts]
        assert lengths.tolist() == [*map(len, want)] and ids.tolist() == sum(want, [])
