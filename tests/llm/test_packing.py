"""Packing: ids equal the tokenizer's, every sequence is filled without gaps, few are used."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from fairsketch.llm.packing import WordTokens, best_fit_plan, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_round_trip(spark):
    rng = random.Random(1)
    words = ["Hello", "don't", "naïve,", "x.", "...", "A1b2", "İstanbul", "ΑΣ", "a b", "<|endoftext|>", "東京", "it's.", "éa", "\x1c", "THE", ",", "ﬁn."]
    texts = [" ".join(rng.choices(words, k=n)) + rng.choice(["", "\n", " \t"]) for n in (1, 2, 5, 50, 300) for _ in range(12)]
    rows = list(enumerate([*texts, None, "", "  ", "word " * 900])) + [(3, "again"), (None, "no id")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    got = pack_documents(df, FILE, capacity=256).collect()
    exact = Tokenizer.from_file(FILE)
    want = sorted((-1 if i is None else i, tuple(exact.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in rows if i != 3)
    docs = {}
    for r in got:
        assert r.length == len(r.token_ids) // 4 and r.ids_crc32 == zlib.crc32(r.token_ids) and r.start == r.piece * 256
        docs.setdefault(-1 if r.doc_id is None else r.doc_id, []).append((r.piece, tuple(np.frombuffer(r.token_ids, "<u4").tolist())))
    del docs[3]
    assert sorted((i, sum((p for _, p in sorted(parts)), ())) for i, parts in docs.items()) == want
    used = check_sequences(got, 256)
    assert used <= 11 / 9 * sum(r.length for r in got) / 256 + 1
    assert pack_documents(df.limit(0), FILE).collect() == []


def test_words_of_every_latin_letter():
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    words = letters + [a + b + end for a, b in zip(letters, letters[7:]) for end in ("", ".", "ſt,", "λ")]
    with open(FILE, encoding="utf-8") as f:
        exact = Tokenizer.from_str(text := f.read())
    tokens = WordTokens(text)
    for _ in range(2):  # learned, then known
        found = tokens.encode([w.encode() for w in words])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [exact.encode(w, add_special_tokens=False).ids for w in words]


def test_plan_equals_best_fit_on_pieces():
    rng = random.Random(2)
    for _ in range(30):
        capacity = rng.choice([10, 64, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 400))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        free = []
        for n in sorted(lengths, reverse=True):
            fits = [f for f in free if f >= n]
            if fits:
                free[free.index(min(fits))] -= n
            else:
                free.append(capacity - n)
        rules = best_fit_plan(counts, capacity)
        placed = {(s + k // each) for _, a, b, s, each, _ in rules for k in range(b - a)}
        assert sum(b - a for _, a, b, *_ in rules) == len(lengths)
        assert len(placed) == len(free)
