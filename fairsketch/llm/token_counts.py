"""Count each document's tokens under a unigram tokenizer without encoding the documents.

A word's best segmentation depends on its prefixes only: the best score at a position is the
best of a shorter prefix plus a piece. The distinct new words of a group of texts are
therefore walked in sorted order, which is the depth-first order of their trie: the scores
of a prefix are computed once for all words that share it, and each word's end gives its
token count. Counts of known words are kept for the texts that follow in the same task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fairsketch.llm.wordhash import text_groups
from fairsketch.sources.tables import read_table

#: Distinct words whose counts a Python worker keeps; beyond it the store is emptied.
KNOWN_WORDS = 1_500_000
START = "▁"
#: How much less likely than the rarest piece a character without a piece is.
UNKNOWN = 10.0


def piece_scores(model: bytes) -> dict[str, float]:
    """The log probability of every piece of a public vocabulary.

    The file orders its pieces by rank and has no probabilities; they follow Zipf's law
    here. Control and byte pieces are left out.
    """
    vocabulary = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(vocabulary.vocab_size()) if not (vocabulary.is_control(i) or vocabulary.is_byte(i) or vocabulary.is_unknown(i))]
    whole = log(sum(1 / (rank + 2.7) for rank in range(len(ids))))
    return {vocabulary.id_to_piece(i): -log(rank + 2.7) - whole for rank, i in enumerate(ids)}


class UnigramCounts:
    """Token counts of words; a character without a piece counts as its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores))
        self._unknown = min(scores.values()) - UNKNOWN
        self._ends = {p[-k:] for p in scores for k in range(1, len(p) + 1)}
        self.known: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known = {}
        scores, ends, longest = self._scores, self._ends, self._longest
        best, tokens, before = [0.0], [0], ""
        for word in sorted(START + w.decode() for w in words if w not in self.known):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -inf, 0
                for start in range(end - 1, max(end - longest, 0) - 1, -1):
                    piece = word[start:end]
                    if piece not in ends:  # no piece ends like this, nor with more before it
                        break
                    score = scores.get(piece)
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if word[end - 1] not in scores and best[end - 1] + self._unknown > top:
                    top, count = best[end - 1] + self._unknown, tokens[end - 1] + len(word[end - 1].encode())
                best.append(top)
                tokens.append(count)
            self.known[word[1:].encode()] = tokens[-1]
            before = word


@cache
def _counts(model: bytes) -> UnigramCounts:
    return UnigramCounts(piece_scores(model))


def _count(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model.value)
        for batch in batches:
            for part in text_groups(batch):
                texts = [(t.as_buffer().to_pybytes() if t.is_valid else b"").split() for t in part["text"]]
                counts.learn(set().union(*texts))
                totals = [sum(map(counts.known.__getitem__, t)) for t in texts]
                columns = [part["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words and n_tokens of every row; null and blank texts have none.

    ``model_file`` is a sentencepiece vocabulary. Words end at ASCII white space and each
    starts with the mark of a new word. Other columns of the input are not read.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_count(model), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to size a training run before tokenizing."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), model)
