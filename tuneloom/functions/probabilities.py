"""Expressions over an array of class probabilities and the parallel array of class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def confidence(probs_col: str = "probabilities") -> Column:
    """Return the highest class probability, or null if the model outputs no probabilities."""
    return array_max(probs_col)


def label_rank(
    label_col: str = "label",
    probs_col: str = "probabilities",
    classes_col: str = "classes",
) -> Column:
    """Return the true label's rank among the classes, where 1 is the most probable.

    On ties, the class with the higher index ranks first. The result is null for a label not in the
    class list. Avoids higher-order functions, which Spark interprets instead of using codegen.
    """
    label_position = array_position(classes_col, col(label_col)).cast("int")
    label_prob = get(probs_col, label_position - 1)
    min_rank = array_position(sort_array(probs_col, asc=False), label_prob)
    later_probs = F.slice(probs_col, label_position + 1, array_size(probs_col))
    return (
        min_rank
        + array_size(later_probs)
        - array_size(array_remove(later_probs, label_prob))
    )


def is_rankable(
    probs_col: str = "probabilities", classes_col: str = "classes"
) -> Column:
    """Return true if the probabilities are non-null and there are at least two classes to rank."""
    return col(probs_col).isNotNull() & (coalesce(array_size(classes_col), lit(0)) >= 2)


def top_k_indexes(k: int, probs_col: str = "probabilities") -> Column:
    """Return zero-based indexes of the ``k`` most probable classes, lowest index first on ties."""
    entries = transform(probs_col, lambda p, i: struct(-p, i.alias("index")))
    return F.slice(sort_array(entries), 1, k)["index"]
