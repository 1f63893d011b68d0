"""Counts of the quality rules against plain Python; limits on made-up groups."""

from __future__ import annotations

import random
import re

from fairsketch.llm.quality_rules import good_documents, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    at = {}
    for k in range(len(words) - 2):
        at.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {j for starts in at.values() if len(starts) > 1 for k in starts for j in range(k, k + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark):
    rng = random.Random(10)
    parts = ["a", "b", "c", "dé", "#x", "\U0001f600", "<b>"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.choice([0, 2, 3, 9, 60, 200]))) for _ in range(300)]
    texts += [None, "", " ", "x " * 30000, " ".join(map(str, range(500)))]
    rows = [(i, t, None if i % 5 else "en", "s", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: tuple(r[1:7]) for r in judge_quality(df).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}
    assert judge_quality(df.limit(0)).collect() == []


def test_limits_follow_the_group(spark):
    rng = random.Random(11)

    def text(mark, share):
        return " ".join(f"w{rng.randrange(9**6)}" + (mark if rng.random() < share else "") for _ in range(120))

    rows = [(k, text("|", 0.9), "en", "tables") for k in range(60)] + [(100 + k, text("|", 0.0), "en", "prose") for k in range(60)]
    rows.append((200, text("|", 0.9), "en", "prose"))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(df).collect() if not r.kept} == {200}


def test_common_junk_stays_out(spark):
    """Made-up junk is a third of one source and most of another."""
    rng = random.Random(12)
    rows = []
    for source, junk in (("books", 0), ("news", 0), ("forum", 40), ("dump", 84)):
        for k in range(120):
            mark = "####" if k < junk else ""
            rows.append((len(rows), " ".join(f"w{rng.randrange(9**6)}{mark}" for _ in range(80)), "en", source, k >= junk))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean")
    assert {r.doc_id: r.kept for r in judge_quality(df).collect()} == {r[0]: r[4] for r in rows}


def test_groups_without_junk_stay_whole(spark):
    """Symbols rise evenly over the texts; repeated rows and a group of one are judged alike."""
    rows = [(k, " ".join(f"w{k}v{j}" + ("|" if j < k // 8 else "") for j in range(100)), "en", "notes") for k in range(160)]
    rows += [rows[-1], (900, rows[0][1], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = judge_quality(df).collect()
    assert len(got) == len(rows) and all(r.kept for r in got)


def test_good_documents_are_read_once(spark, scratch):
    """Made-up texts: too short ones, marked ones and good ones; a row without an id, and one twice."""
    rng = random.Random(13)
    texts = [" ".join(f"w{rng.randrange(9**6)}{'|||' if k % 10 == 0 else ''}" for _ in range(20 if k % 4 == 1 else 80)) for k in range(200)]
    rows = [(k if k != 2 else None, t, "en" if k % 2 else None, "s", k) for k, t in enumerate([*texts, None])]
    df = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, kept int")
    df.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    good = good_documents(docs)
    kept = {r.doc_id for r in judge_quality(docs, id_col="kept").collect() if r.kept}
    assert 0 < len(kept) < 200 and good.columns == df.columns
    assert sorted(map(repr, good.collect())) == sorted(repr(r) for r in df.collect() if r.kept in kept)
    # Verdicts come with the texts, which are not read again to be joined with them.
    assert not {*good.inputFiles()} & {*docs.inputFiles()}
