"""Score texts for quality with a kernel classifier on statistics of the text.

Random Fourier features approximate a Gaussian kernel, so ridge regression on them is a
kernel machine whose size doesn't depend on the number of samples: every task adds up its
share of the normal equations, and only their sum, ``FEATURES`` squared numbers, reaches the
driver. An isotonic curve, fitted on samples that the regression hasn't seen, turns the
result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.llm.quality_rules import MEASURES, measured
from fairsketch.sources.tables import read_table
from fairsketch.workspace import written

FEATURES, WIDTH, RIDGE, SEED = 256, 2.0, 1e-3, 17
#: Steps in which the regression's results are counted for the isotonic curve.
STEPS = 2000
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 1
STATISTICS = ["log_words", "word_length", "log_lines", *MEASURES]


def fold(doc_id: Column) -> Column:
    """Which of ``FOLDS`` parts a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the statistics of each text as an array; shares are on a root scale."""
    rows = measured(docs)
    n = F.greatest("n_words", F.lit(1))
    x = [F.log1p("n_words"), F.col("word_chars") / n, F.log1p("n_lines"), *(F.sqrt(m) for m in MEASURES)]
    return rows.select("doc_id", F.array(*(c.cast("double") for c in x)).alias("x"))


@dataclass
class Classifier:
    """Centre and scale of the statistics, the weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions, phases = rng.normal(0, 1 / WIDTH, (len(self.centre), FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((x - self.centre) / self.scale, -8, 8) @ directions + phases
        return np.hstack((np.cos(z) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))))

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(x), self.raw, self.probability)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to total / count (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for t, c in zip(total.tolist(), count.tolist(), strict=True):
        blocks.append([t, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), t / c) for t, c, n in blocks])


def fit(samples: DataFrame) -> Classifier:
    """Fit on rows of x, label (0 or 1) and fold; the fold ``CALIBRATION`` sets the curve.

    Without samples every text scores 0.5.
    """
    size = len(STATISTICS)
    spread = samples.select(*(F.avg(F.get("x", F.lit(i))) for i in range(size)), *(F.stddev_pop(F.get("x", F.lit(i))) for i in range(size))).first()
    if spread[0] is None:
        return Classifier(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    model = Classifier(np.array(spread[:size]), np.maximum(np.array(spread[size:]), 1e-3), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(_matrix(batch["x"]))
                total += z.T @ np.column_stack((z, batch["label"].to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["row", "sums"])

    learning = samples.where(F.col("fold") != CALIBRATION).select("x", "label").mapInArrow(sums, "row long, sums array<double>")
    cells = learning.select("row", F.posexplode("sums").alias("column", "value")).groupBy("row", "column").agg(F.sum("value")).collect()
    equations = np.zeros((FEATURES + 1, FEATURES + 2))
    for row, column, value in cells:
        equations[row, column] = value
    ridge = RIDGE * max(equations[-1, -2], 1) * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(equations[:, :-1] + ridge, equations[:, -1])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                step = np.floor(np.clip(model.raw_scores(_matrix(batch["x"])), -0.5, 1.5) * STEPS / 2).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch["label"]], ["step", "label"])

    held = samples.where(F.col("fold") == CALIBRATION).select("x", "label").mapInArrow(steps, "step long, label double")
    counted = np.array(sorted(held.groupBy("step").agg(F.sum("label"), F.count("*")).collect()), dtype=np.float64).reshape(-1, 3)
    if len(counted):
        model.raw, model.probability = (counted[:, 0] + 0.5) * 2 / STEPS, isotonic(counted[:, 1], counted[:, 2])
    else:
        model.raw, model.probability = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """doc_id, held_out and score (0 to 1, higher is better) of every row.

    Learns from the labelled documents outside the fold ``HELD_OUT``; rows without a label
    of 0 or 1 teach nothing. Only the text's statistics enter a score. Null and empty texts
    are scored like any other. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = written(statistics(docs), "statistics")
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)").distinct()
    samples = rows.join(labels, "doc_id").withColumn("fold", fold(F.col("doc_id"))).where(F.col("fold") != HELD_OUT)
    model = fit(written(samples.select("x", "label", "fold"), "samples"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch["x"])) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = rows.select(F.col("doc_id").cast("long"), "x").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, and whether 0.3 or more says to keep them."""
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
