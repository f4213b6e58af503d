"""Shared by the text classifiers: a bounded labelled sample and a calibrated score."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``rows`` labelled documents, picked by a hash of doc_id.

    A rare label gets up to half of the sample, if there are so many of it.
    ``rows`` bounds both the broadcast of the picked ids and what the driver
    holds to fit a model. Rows without a label or a text are passed over.
    """
    labelled = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    first = lambda value: labelled.where(F.col("label") == value).orderBy(*order).limit(rows)
    place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    picked = first(0).unionByName(first(1)).withColumn("place", place).orderBy(F.col("place") > rows // 2, *order).limit(rows).drop("place")
    found = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "label")
        .collect()
    )
    found.sort()
    return [r.text for r in found], np.array([r.label for r in found], dtype=float)


def fit_sigmoid(x: np.ndarray, y: np.ndarray, rounds: int = 60) -> list[float]:
    """Weights, last the offset, of the logistic curve that turns the columns of ``x`` into the chance of label 1.

    Both labels weigh the same in total, and the targets are drawn in slightly
    from 0 and 1, so the fit stays finite where the labels separate fully.
    With one label only, or no rows, the curve is flat at that label or 0.5.
    """
    n1, n0 = float(y.sum()), float(len(y) - y.sum())
    if not n1 or not n0:
        return [0.0] * x.shape[1] + [0.0 if n1 == n0 else math.copysign(3.0, n1 - n0)]
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(y > 0, 0.5 / n1, 0.5 / n0)
    mean, spread = x.mean(0), x.std(0)
    spread[spread == 0] = 1.0
    design = np.c_[(x - mean) / spread, np.ones(len(x))]
    ridge = 1e-4 * np.eye(design.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (target - p)) - ridge @ beta
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + ridge, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    slopes = beta[:-1] / spread
    return [*slopes.tolist(), float(beta[-1] - slopes @ mean)]


def sigmoid(x: tuple[float, ...], curve: list[float]) -> float:
    """Height of a fitted curve at one point."""
    at = sum(a * b for a, b in zip(x, curve, strict=False)) + curve[-1]
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, at))))
