"""Expressions for ensemble blending, confidence, predicted labels and classification metrics."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blend weight of each ensemble member, in summation order.
BLEND_WEIGHTS = {"p_rf": 0.4, "p_et": 0.35, "p_gb": 0.25}

# Default decision threshold for an untuned model.
NEUTRAL_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def blend_probabilities(weights: Mapping[str, float] = BLEND_WEIGHTS) -> Column:
    """Sum the weighted member probabilities. Nulls count as 0; weights are not renormalised."""
    terms = (F.coalesce(name, F.lit(0.0)) * weight for name, weight in weights.items())
    return reduce(operator.add, terms)


def confidence(probability: Column) -> Column:
    """Return the probability's distance from 0.5, regardless of the decision threshold."""
    return F.abs(probability - 0.5)


def predict_label(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability strictly exceeds the threshold, else 0."""
    return (probability > threshold).cast("int")


def confusion_counts(prediction: Column) -> list[Column]:
    """Return the `tn`, `fp`, `fn` and `tp` aggregates. Rows with a null label are excluded."""
    cell_index = F.col("label") * 2 + prediction
    return [
        F.count_if(cell_index == 2 * label + predicted).alias(name)
        for name, (label, predicted) in CONFUSION_OUTCOMES.items()
    ]


def n_evaluated() -> Column:
    """Return the total row count of a confusion matrix."""
    return F.expr("tn + fp + fn + tp")


def n_correct() -> Column:
    return F.expr("tn + tp")


def accuracy() -> Column:
    return n_correct() / n_evaluated()


def predicts_both_classes() -> Column:
    return F.expr("tn + fn > 0 AND fp + tp > 0")
