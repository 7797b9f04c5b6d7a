"""Training utilities shared by the classifiers: bounded sampling of labelled texts, and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.texts import select_id_and_text
from shelfmill.operators.frames import matching
from shelfmill.operators.ranking import first_per_group
from shelfmill.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents, sampled by id hash.

    Null ids and labels are ignored. Multiple labels for an id are averaged, and multiple texts for an id are
    deduplicated to one.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    typed_labels = labels.select(
        F.col(id_col).cast("long"), F.col(label_col).cast("double")
    ).toDF("doc_id", "label")
    mean_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        matching(mean_labels, texts, ["doc_id"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return materialize(
        first_per_group(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            ["doc_id"],
            F.xxhash64("text"),
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
