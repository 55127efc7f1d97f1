"""Grade documents by an ordinal regression on hashed text.

One set of weights serves all grades: a document's score is the sum of the weights of its distinct words and of a
few shares (word endings by character class, words that repeat the one before).  Ordered thresholds turn the score
into the probability of reaching each grade (cumulative link).  The model is fitted on a bounded sample of rated documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import Words, range_hashes, slices, _BASE, _folded
from starforge.sources.tables import read_table

WORD_BITS = 20
SHAPES = 1 << 10
SAMPLE_PER_GRADE = 3_000
STEPS = 500
SPARSITY = 2e-4
KEEP_AT = 0.5

_KIND = np.arange(256, dtype=np.int64)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


@dataclass
class OrdinalModel:
    """Weights by feature, and one falling intercept for each grade above the lowest."""

    weights: np.ndarray
    intercepts: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest, one column per grade."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] + self.intercepts, -30, 30)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every feature of a text column."""
    words = Words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts())
    size = np.maximum(words.counts(), 1)
    if not len(rows):
        return rows, rows, np.zeros(0, np.float32)
    last = words.data[words.ends - 1]
    ends = words.ends - (np.isin(last, np.frombuffer(b".,;:!?", np.uint8)) & (words.ends - words.starts > 1))
    codes = range_hashes(_folded[words.data], words.starts, ends, _BASE)
    known = np.unique(rows << WORD_BITS | (codes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    before = words.data[np.maximum(words.ends - 2, words.starts)]
    shape = (_KIND[last] * 31 + _KIND[before]) % (SHAPES - 1)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1]))
    shapes, uses = np.unique(np.concatenate([rows * SHAPES + shape, rows[again] * SHAPES + SHAPES - 1]), return_counts=True)
    owner = shapes // SHAPES
    return (np.concatenate([known >> WORD_BITS, owner]),
            np.concatenate([known & ((1 << WORD_BITS) - 1), (1 << WORD_BITS) + shapes % SHAPES]),
            np.concatenate([np.ones(len(known), np.float32), (10 * uses / size[owner]).astype(np.float32)]))


def hashed_features(docs: DataFrame) -> DataFrame:
    """``docs (text, more)`` with the text replaced by its ``features`` and their ``amounts``."""
    kept = [name for name in docs.columns if name != "text"]
    schema = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, columns, amounts = features(part.column("text"))
                order = np.argsort(rows, kind="stable")
                ends = pa.array(np.searchsorted(rows[order], np.arange(part.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v[order], kind)) for v, kind in ((columns, pa.int32()), (amounts, pa.float32()))]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), *lists], names=[*kept, "features", "amounts"])

    return docs.select(*kept, "text").mapInArrow(run, f"{schema}, features array<int>, amounts array<float>")


def rated_sample(docs: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> pa.Table:
    """``(doc_id, grade, features, amounts)`` of at most ``per_grade`` rated documents of each grade, chosen by a hash of the id.

    Texts are hashed in Spark, so a document sends at most one value per feature, however long it is.
    """
    grades = [r[0] for r in ratings.where("grade is not null").select("grade").distinct().orderBy("grade").collect()]
    chosen = reduce(DataFrame.union, [ratings.where(F.col("grade") == g).select("doc_id", "grade").distinct()
                                      .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_grade) for g in grades], ratings.select("doc_id", "grade").limit(0))
    return hashed_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow().sort_by("doc_id").combine_chunks()


def fit_ordinal(sample: pa.Table, steps: int = STEPS, sparsity: float = SPARSITY) -> OrdinalModel:
    """Fit the cumulative-link model by proximal adaptive gradients; an L1 penalty leaves chance words at zero.

    Grades are the sample's distinct values in order.  With a single grade, or an empty sample, nothing tells
    documents apart, and every document with words reaches the highest grade.
    """
    values, grade = np.unique(sample.column("grade").to_numpy(), return_inverse=True)
    levels = max(len(values) - 1, 0)
    listed = [sample.column(name).combine_chunks() for name in ("features", "amounts")]
    columns, amounts = (column.flatten().to_numpy() for column in listed)
    rows = np.repeat(np.arange(len(grade)), listed[0].value_lengths().to_numpy())
    common = np.bincount(columns, minlength=(1 << WORD_BITS) + SHAPES) >= 3
    used = np.flatnonzero(common)
    kept = common[columns]
    rows, columns, amounts = rows[kept], np.searchsorted(used, columns[kept]), amounts[kept]
    weights, squares = np.zeros(len(used)), np.full(len(used), 1e-8)
    cuts, cut_squares = np.linspace(1, -1, levels) if levels > 1 else np.zeros(levels), np.full(levels, 1e-8)
    each, sigmoid = np.arange(len(grade)), lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for _ in range(steps if levels else 0):
        score = np.bincount(rows, amounts * weights[columns], minlength=len(grade))
        reach = np.hstack([np.ones((len(grade), 1)), sigmoid(score[:, None] + cuts), np.zeros((len(grade), 1))])
        upper, lower = reach[each, grade], reach[each, grade + 1]
        slope = (upper + lower - 1) / len(grade)
        gradient = np.bincount(columns, amounts * slope[rows], minlength=len(used))
        squares += gradient ** 2
        pace = 0.2 / np.sqrt(squares)
        weights -= pace * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        chance = np.maximum(upper - lower, 1e-9) * len(grade)
        cut = np.bincount(grade, -upper * (1 - upper) / chance, levels + 2)[1:levels + 1] + np.bincount(grade + 1, lower * (1 - lower) / chance, levels + 2)[1:levels + 1]
        cut_squares += cut ** 2
        cuts = np.sort(cuts - 0.2 * cut / np.sqrt(cut_squares))[::-1]
    dense = np.zeros(len(common), np.float32)
    dense[used] = weights
    return OrdinalModel(dense, cuts)


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` (0 is the lowest) and ``tail_probability`` (of the highest grade).

    Whole texts count.  Null, empty and blank texts have no words to judge: both results are 0.  Input columns
    named like a result are replaced; repeated rows are graded alike.
    """
    docs = docs.drop("expected_grade", "tail_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                rows, columns, amounts = features(part.column("text"))
                reach = fitted.reach(np.bincount(rows, amounts * fitted.weights[columns], minlength=part.num_rows))
                worded = np.bincount(rows, minlength=part.num_rows) > 0
                reach[~worded] = 0
                tail = reach[:, -1] if reach.shape[1] else worded.astype(float)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(reach.sum(1)), pa.array(tail)],
                                                 names=[*part.schema.names, "expected_grade", "tail_probability"])

    return docs.mapInArrow(run, f"{schema}, expected_grade double, tail_probability double")


def select_documents(docs: DataFrame, rated: DataFrame, ratings: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """The graded ``docs`` that reach the highest grade with probability ``keep_at`` or more; fitted on ``rated`` texts.

    Without rated documents every document with words is kept.  An empty table gives an empty result.
    """
    return grade_documents(docs, fit_ordinal(rated_sample(rated, ratings))).where(F.col("tail_probability") >= keep_at)


def safety_grades(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for poor text, 1 for sound but toxic text, 2 for sound and harmless text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.where("doc_id is not null").select("doc_id", grade.alias("grade")).where("grade is not null")


def selected_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth keeping, each with its expected grade and its probability of being sound and harmless."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return select_documents(docs, docs, safety_grades(read_table(spark, tables_dir, "labels"))).drop("text")
