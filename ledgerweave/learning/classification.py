"""Classify wallets with a random forest trained on analysts' tags."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.learning.features import build_wallet_features
from ledgerweave.plans.sessions import bind_to_session, create_child_session
from ledgerweave.plans.storage import checkpoint, measured, store

HOLDOUT_MODULUS = 5
EXAMPLES_PER_TASK = 500_000


def classify_wallets(
    transfers: DataFrame,
    tags: DataFrame,
    num_trees: int = 30,
    max_depth: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return ``id, known_tag, held_out, predicted_tag, confidence`` per wallet with a transfer.

    A tag is known if the analysts agree on it. Known tags of ids divisible by five are held out for
    evaluation and never used in training. ``confidence`` is the predicted class's probability.
    """
    consensus_tag = F.when(F.min("tag") == F.max("tag"), F.min("tag")).alias(
        "known_tag"
    )
    features = build_wallet_features(transfers)
    has_label = F.col("known_tag").isNotNull()
    wallets = features.join(tags.groupBy("id").agg(consensus_tag), "id", "left")
    wallets = wallets.withColumn(
        "held_out", has_label & (F.col("id") % HOLDOUT_MODULUS == 0)
    )
    is_train = has_label & ~F.col("held_out")
    train_tag = F.when(is_train, F.col("known_tag"))
    wallets, stats = measured(
        store,
        wallets,
        examples=F.count(train_tag),
        first=F.min(train_tag),
        last=F.max(train_tag),
    )
    base_columns = ["id", "known_tag", "held_out"]
    if stats["first"] == stats["last"]:
        only_tag = F.lit(stats["first"]).cast("string").alias("predicted_tag")
        return wallets.select(
            *base_columns,
            only_tag,
            only_tag.isNotNull().cast("double").alias("confidence"),
        )

    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    wallets = assembler.transform(wallets)
    # The forest samples by row position, so a fixed row order makes training deterministic.
    spark = transfers.sparkSession
    partitions = max(
        spark.sparkContext.defaultParallelism, stats["examples"] // EXAMPLES_PER_TASK
    )
    train_set = wallets.filter(is_train).select("id", "known_tag", "features")
    train_set = checkpoint(
        train_set.repartition(partitions, "id").sortWithinPartitions("id")
    )
    # A binary model serializes its session into tasks, which fails if that has observed a metric.
    train_set = bind_to_session(create_child_session(spark, {}), train_set)

    indexer = StringIndexer(
        inputCol="known_tag", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(train_set)
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    scored = forest.fit(indexer.transform(train_set)).transform(wallets)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels
    )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return decoder.transform(scored).select(*base_columns, "predicted_tag", confidence)
