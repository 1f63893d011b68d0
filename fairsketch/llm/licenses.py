"""Find licence notices, also misspelt ones, and say where they stand.

Plain phrases are looked up word by word. The longer notices may hold up to a tenth of
their length in errors: a notice cut into one part more than the errors allowed has at
least one part without an error (pigeonhole), so exact parts locate the candidates, and the
``regex`` library's bounded-error matching then verifies the text around each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
ERROR_SHARE = 10
#: Digits, a-z and every byte of a non-ASCII character stay; A-Z become a-z; the rest separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Notice:
    def __init__(self, text: str, label: str):
        self.label, self.size, self.errors = label, len(text), len(text) // ERROR_SHARE
        self.pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(text.encode(), literal_spaces=True), self.errors))
        edges = [self.size * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.seeds = [(a, text[a:b].encode()) for a, b in zip(edges, edges[1:])]


def places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def notices_in(text: bytes, notices: list[Notice]) -> list[tuple[int, int, str, int, int]]:
    """Start, end, label, errors and length of each notice found; the best of those that overlap."""
    found = []
    for notice in notices:
        looked = -1
        for at, seed in sorted({(p - a, a) for a, seed in notice.seeds for p in places(text, seed)}):
            if at <= looked:  # the window before covers this candidate
                continue
            start = max(at - 2 * notice.errors, 0)
            window = text[start : at + notice.size + 4 * notice.errors]
            looked = at + notice.errors
            if match := notice.pattern.search(window):
                found.append((sum(match.fuzzy_counts), start + match.start(), start + match.end(), notice))
    kept: list[tuple[int, int, str, int, int]] = []
    for errors, start, end, notice in sorted(found, key=lambda f: (f[0] / f[3].size, f[1], -f[3].size)):
        if all(end <= k[0] or k[1] <= start for k in kept):
            kept.append((start, end, notice.label, errors, notice.size))
    return sorted(kept)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = [Notice(text, label) for text, label in NOTICES.items()]
    phrases = [(b" %s " % phrase.encode(), phrase.count(" ") + 1, label) for phrase, label in PHRASES.items()]
    kinds = [pa.int64()] * 5 + [pa.string()] * 3 + [pa.float64()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_WORD_BYTES).split()
            flat = b" %s " % b" ".join(words)
            base = [(flat.count(b" ", 0, at), size, label) for part, size, label in phrases for at in places(flat, part)]
            near = notices_in(flat, notices)
            spans = [
                f"{label}:{flat.count(b' ', 0, start + 1) - 1}:{flat.count(b' ', 0, end - 1) - 1}:{errors}"
                for start, end, label, errors, _ in near
            ]
            plain = {label for *_, label in base}
            score = 1.0 if base else max((1 - errors / size for *_, errors, size in near), default=0.0)
            rows.append((
                doc, len(words), len(base), min((b[0] for b in base), default=None), max((b[0] for b in base), default=None),
                ",".join(sorted(plain)), ",".join(sorted(plain | {n[2] for n in near})), ",".join(spans), score,
            ))
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, spans string, score double"
)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every text; one row per input row.

    Words are runs of digits, letters a-z (A-Z count as these) and non-ASCII characters.
    n_base counts the places of plain phrases, first_word and last_word are the smallest and
    largest of their word positions. ``spans`` lists the notices as label:first word:last
    word:errors. The score is 1 for a plain phrase, else the best notice's share of right
    characters, else 0. Null and empty texts have no words. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_scan, COLUMNS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents, to leave out texts that may not be used."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
