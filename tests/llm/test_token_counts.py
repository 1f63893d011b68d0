"""Token counts against the unigram model of the tokenizers library over the same scores."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer
from tokenizers.models import Unigram

from fairsketch.llm.token_counts import START, UnigramCounts, count_tokens, piece_scores

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_unigram_model():
    with open(FILE, "rb") as f:
        scores = piece_scores(f.read())
    exact = Tokenizer(Unigram([("<unk>", 0.0), *((p, s) for p, s in scores.items())], 0, False))
    rng = random.Random(4)
    letters = "etaoinshrdluéß.,-AB1"
    words = {"".join(rng.choices(letters, k=rng.randint(1, 25))) for _ in range(4000)} | {"the", "internationalization", "x" * 300}
    counts = UnigramCounts(scores)
    counts.learn({w.encode() for w in words})
    for w in words:
        assert counts.known[w.encode()] == len(exact.encode(START + w).ids), w


def test_whole_texts(spark):
    rows = [(1, "the cat the cat"), (2, "the  cat\n"), (3, None), (4, " "), (5, "\U0001f9ff"), (None, "cat")]
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(df, FILE).collect()}
    assert got[1] == (4, 2 * got[2][1]) and got[2][0] == 2 and got[3] == got[4] == (0, 0)
    assert got[5] == (1, 5)  # the mark of a word, and four bytes
    assert count_tokens(df.limit(0), FILE).collect() == []
