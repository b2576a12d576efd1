"""Label cleaning and training data sampling for the classifiers."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    row_number,
    xxhash64,
)

from starwright.llm.tasks import to_python_strings
from starwright.storage.scratch import temporary_table


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`. Drop nulls and other values; resolve conflicts to 1."""
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return valid_labels.groupBy(doc_id).agg(F.max(label).alias("label"))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """Collect full texts and their labels, up to `max_rows` rows and `max_chars` total characters.

    `labels` is the output of `clean_labels`. Rows are selected and ordered by a hash of `doc_id`,
    so the sample does not depend on partitioning. Texts longer than a tenth of `max_chars` are
    skipped, and each id contributes at most one text.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = broadcast(matched_labels.orderBy(*sort_keys).limit(max_rows))
    candidates = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
        .withColumn("chars", length("text"))
        .filter(col("chars") <= max_chars // 10)
    )
    with temporary_table(candidates) as materialized:
        # Run the single-partition window on lengths only, as the texts may far exceed `max_chars`.
        window = Window.orderBy(*sort_keys)
        running_totals = materialized.select(
            "doc_id",
            row_number().over(window).alias("place"),
            F.sum("chars").over(window).alias("filled"),
        )
        within_budget = broadcast(running_totals.filter(col("filled") <= max_chars))
        sample = materialized.join(within_budget, "doc_id").toArrow().sort_by("place")
    return to_python_strings(sample["text"]), sample["label"].to_numpy()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
