"""Expected values from a regression that never saw the row it predicts.

Rows are dealt into folds by a hash of their contents, so copies share a fold, and each
fold is predicted by a model of the others.  The models minimise absolute errors, by
least squares that weigh rows down by their last error, so mistyped records hardly
matter.  A pass over the rows sums up one small matrix per model and partition; rows
themselves never leave their tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
PASSES = 5
#: Errors below this, in units of the target, weigh alike.
CLOSE = 1.0


def _inputs(columns: Sequence[str]) -> Column:
    """A constant, each input, and whether it is missing; missing and infinite inputs are 0."""
    terms = [F.lit(1.0)]
    for c in columns:
        value = F.col(f"`{c}`").cast("double")
        known = value.isNotNull() & (F.abs(value) < float("inf"))
        terms += [F.when(known, value).otherwise(0.0), F.when(known, 0.0).otherwise(1.0)]
    return F.array(*terms)


def _solved(moments: np.ndarray) -> np.ndarray:
    """Weights of the inputs from the sums of their products, the target last."""
    products, target = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    scaled = products / np.outer(scale, scale) + 1e-9 * np.eye(len(scale))
    return np.where(np.diag(products) > 0, np.linalg.solve(scaled, target / scale) / scale, 0.0)


def with_expected(df: DataFrame, target: str, inputs: Sequence[str], copies_by: Sequence[str], name: str = "expected") -> DataFrame:
    """``df`` with the expected ``target`` of every row, from models trained without the row and its copies.

    Rows equal in all columns ``copies_by`` are copies and get the same value.  Rows
    without a target are predicted but teach nothing.  With no other rows to learn
    from, 0 is expected.
    """
    width = 2 * len(inputs) + 2
    fold = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in copies_by)), F.lit(FOLDS)).cast("int")
    rows = df.select(fold.alias("fold"), _inputs(inputs).alias("x"), F.col(target).cast("double").alias("y")).where("y IS NOT NULL AND NOT isnan(y)")
    rows = rows.persist()

    def moments(weights: np.ndarray | None) -> np.ndarray:
        """Sums of weighted products for each model, over all rows but those of its fold."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((FOLDS, width, width))
            for batch in batches:
                y, held = batch.column("y").to_numpy(), batch.column("fold").to_numpy()
                x = batch.column("x").flatten().to_numpy().reshape(len(y), width - 1)
                both = np.column_stack([x, y])
                for k in range(FOLDS):
                    mine = held != k
                    part = both[mine]
                    weight = 1.0 if weights is None else 1 / np.maximum(np.abs(part[:, -1] - part[:, :-1] @ weights[k]), CLOSE)[:, None]
                    sums[k] += (part * weight).T @ part
            yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()})

        found = rows.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(FOLDS * width * width)
        for r in found:
            sums[r.cell] = r.value
        return sums.reshape(FOLDS, width, width)

    weights = None
    for _ in range(PASSES):
        weights = np.array([_solved(m) for m in moments(weights)])
    rows.unpersist()
    model = F.array(*(F.array(*map(F.lit, w)) for w in weights.tolist()))
    dot = F.aggregate(F.zip_with(_inputs(inputs), F.get(model, fold), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return df.withColumn(name, dot)
