"""Collect a size-limited sample of labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.frames import sanitize_text
from ledgerweave.plans.storage import scratch_scope, store


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    max_bytes: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_examples`` full texts, totalling at most ``max_bytes``, with labels.

    Examples are selected in id hash order, so the sample is deterministic regardless of
    partitioning. Null ids, labels other than 0 and 1, and ids with conflicting labels are
    ignored. Duplicate rows are removed.
    """
    doc_id = F.col(id_column).alias("id")
    sort_keys = [F.xxhash64("id"), "id"]
    texts = documents.select(doc_id, sanitize_text(text))
    valid_labels = labels.filter(F.col(label).cast("double").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy(doc_id)
        .agg(F.avg(F.col(label).cast("double")).alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        consistent_labels.join(texts, "id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").filter(
        F.octet_length("text") <= max_bytes
    )
    join_keys = ["id", "version"]
    with scratch_scope(documents.sparkSession):
        examples = store(examples.distinct().withColumn("version", F.xxhash64("text")))
        # Run the single-partition window on sizes only, then join back the texts that fit.
        sizes = examples.select(*join_keys, F.octet_length("text").alias("size"))
        sizes = sizes.orderBy(*sort_keys, "version").limit(max_examples)
        cumulative_bytes = F.sum("size").over(Window.orderBy(*sort_keys, "version"))
        within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
            F.col("so_far") <= max_bytes
        )
        sample = (
            examples.join(F.broadcast(within_budget), join_keys)
            .orderBy(*sort_keys, "version")
            .toArrow()
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)
