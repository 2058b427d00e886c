"""Near-duplicate document detection with MinHash locality-sensitive hashing (LSH).

Buckets are never expanded into all pairs or truncated:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket member is compared only with the bucket's leader, its smallest node. This resolves a
   group of duplicates of any size in linear time.
3. Buckets that still span several connected components are split into tiles of bounded size and
   searched for cross-component pairs only. Each tile emits just the edges needed to merge them.

Candidate pairs are filtered by signature first, then verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import from_binaries, from_lists, segment_sums, to_lists
from ledgerweave.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    MAX_ID,
    Columns,
    annotate,
    document_key,
    flat_map,
    select_keyed_texts,
    map_groups,
    alias_passthrough_columns,
    join_results,
)
from ledgerweave.llm.minhash import SIGNATURE_SCHEMA, MinHash
from ledgerweave.llm.sieve import build_bloom_predicate
from ledgerweave.llm.stars import star_components
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.storage import store, store_and_count, store_with_cleanup

# Average number of shingles plus signature positions on one side of a tile.
TILE_SIDE = 500_000


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the
    shingle size forms a single shingle. A text that is null or has no words has no shingles and
    matches nothing. Rows that share an id are evaluated on their own texts. Null ids are never
    used as labels, so ``component_id`` is null only if every id in the group is null.
    """
    texts = select_keyed_texts(documents, id_column, text)
    groups = store_with_cleanup(
        documents.sparkSession, lambda: _find_duplicate_groups(texts, minhash)
    )
    component_id = F.nullif(F.col("first.id"), F.lit(MAX_ID))
    output_columns = {"n_shingles": F.col("n_shingles"), "component_id": component_id}
    return join_results(
        documents, groups, id_column, text, output_columns, sparse=False
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    texts = select_keyed_texts(documents, id_column, text)
    is_duplicate = "first != struct(id, version)"
    duplicates = store_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_groups(texts, minhash).filter(
            f"{is_duplicate} OR copies > 1"
        ),
    )
    rows, passthrough = alias_passthrough_columns(
        documents, document_key(id_column, text), without=()
    )
    maybe_duplicate = build_bloom_predicate(duplicates.select(*DOCUMENT_KEY_COLUMNS))
    non_text_columns = [
        alias for alias, original in passthrough.items() if original != text
    ]
    dedup_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        F.xxhash64(F.struct(*non_text_columns).cast("string"))
    )
    ranked = rows.filter(maybe_duplicate).withColumn(
        "place", F.row_number().over(dedup_window)
    )
    deduped = ranked.filter("place = 1").join(
        duplicates.filter(is_duplicate), DOCUMENT_KEY_COLUMNS, "left_anti"
    )
    return (
        union_all([deduped, rows.filter(~maybe_duplicate)])
        .select(*passthrough)
        .toDF(*passthrough.values())
    )


def _find_duplicate_groups(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's ``n_shingles``, row count ``copies`` and smallest group key ``first``."""
    signatures = annotate(
        texts, F.col("text"), SIGNATURE_SCHEMA, minhash.sign, without=["text"]
    )
    signatures = store(signatures.withColumn("node", F.monotonically_increasing_id()))
    representative = F.min(
        F.struct(*DOCUMENT_KEY_COLUMNS, "node", "n_shingles", "signature", "buckets")
    ).alias("copy")
    distinct_sets = (
        signatures.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
    )
    nodes = store(distinct_sets.select("fingerprint", "copy.*"))

    labelled = store(
        _join_component_labels(
            nodes,
            _find_components(nodes, texts, minhash),
            "fingerprint",
            *DOCUMENT_KEY_COLUMNS,
        )
    )
    min_keys = store(
        labelled.groupBy("component").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
        )
    )
    keys_by_fingerprint = labelled.join(min_keys, "component").select(
        "fingerprint", "first"
    )
    doc_counts = signatures.groupBy(
        *DOCUMENT_KEY_COLUMNS, "n_shingles", "fingerprint"
    ).agg(F.count("*").alias("copies"))
    groups = doc_counts.join(keys_by_fingerprint, "fingerprint", "left").drop(
        "fingerprint"
    )
    return groups.withColumn(
        "first", F.coalesce("first", F.struct(*DOCUMENT_KEY_COLUMNS))
    )


def _join_component_labels(
    rows: DataFrame, components: DataFrame, *columns: str
) -> DataFrame:
    joined = rows.select("node", *columns).join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = store(bucket_stats.filter("size > 1"))
    members = store(
        node_buckets.filter(
            build_bloom_predicate(shared_buckets.select("bucket"))
        ).join(shared_buckets, "bucket")
    )
    member_ids = members.select("node")
    candidate_nodes = store(
        nodes.filter(build_bloom_predicate(member_ids)).join(
            member_ids, "node", "left_semi"
        )
    )
    candidates = store(_add_shingle_sets(candidate_nodes, texts, minhash))

    leader_pairs = (
        members.filter("node != leader")
        .selectExpr("node AS a", "leader AS b")
        .distinct()
    )
    signature_matches = _filter_by_signature(leader_pairs, candidates, minhash)
    components = star_components(
        store(_filter_by_jaccard(signature_matches, candidates, minhash))
    )
    non_leaders = members.filter("size > 2 AND node != leader")
    return _merge_remaining_components(non_leaders, components, candidates, minhash)


def _add_shingle_sets(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute shingle sets for these nodes only, since full sets are larger than the texts."""

    def compute_shingles(strings: pa.Array) -> Columns:
        shingles, offsets = minhash.shingle_sets(strings)
        return [to_lists(shingles.view(np.int64), offsets)]

    joined = texts.filter(
        build_bloom_predicate(nodes.select(*DOCUMENT_KEY_COLUMNS))
    ).join(nodes, DOCUMENT_KEY_COLUMNS)
    projected = joined.select("node", "n_shingles", "signature", "buckets", "text")
    shingled = annotate(
        projected,
        F.col("text"),
        "shingles array<long>",
        compute_shingles,
        without=["text"],
    )
    return shingled.dropDuplicates(["node"])


def _join_pair_values(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            candidates.selectExpr(f"node AS {side}", f"{column} AS of_{side}"), side
        )
    return pairs


def _filter_by_signature(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        matches = from_binaries(batch["of_a"])[0] == from_binaries(batch["of_b"])[0]
        mask = (
            matches.reshape(-1, minhash.hashes).sum(axis=1) >= minhash.least_agreement
        )
        yield batch["a"].filter(mask), batch["b"].filter(mask)

    return flat_map(
        _join_pair_values(pairs, candidates, "signature"),
        "a long, b long",
        filter_batch,
    )


def _filter_by_jaccard(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    set_columns = F.array_intersect("of_a", "of_b"), "of_a", "of_b"
    is_similar = minhash.reached_by(
        *(F.size(column).cast("long") for column in set_columns)
    )
    return (
        _join_pair_values(pairs, candidates, "shingles")
        .filter(is_similar)
        .select("a", "b")
    )


def _merge_remaining_components(
    members: DataFrame, components: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge components connected by edges between non-leader members of a bucket."""
    members = store(_join_component_labels(members, components, "bucket"))
    bucket_flags = members.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    members, num_remaining = store_and_count(
        members.join(store(bucket_flags.filter("mixed")), "bucket")
    )
    if not num_remaining:
        return components
    viable_candidates = store(
        _prune_candidates(
            candidates.join(members.select("node").distinct(), "node"), minhash
        )
    )

    def find_tile_edges(_: str, rows: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if edges := list(_find_spanning_links(pa.concat_batches(list(rows)), minhash)):
            yield list(zip(*edges))

    tile_edges = map_groups(
        _build_comparison_tiles(members, viable_candidates),
        "tile",
        "a long, b long",
        find_tile_edges,
    )
    edges, num_edges = store_and_count(tile_edges)
    return star_components(edges.union(components)) if num_edges else components


def _prune_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop nodes that share too few shingles to reach the similarity threshold.

    Adds ``shared``, the number of shingles also found in any other node, which is an upper bound
    on every intersection size. This avoids pairwise comparisons for large groups of documents that
    collide in a bucket only because they quote the same passage.
    """
    shingle_stats = candidates.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unshared_counts = shingle_stats.filter("holders = 1").groupBy("node").count()
    with_counts = candidates.join(unshared_counts, "node", "left")
    shared_count = F.col("n_shingles") - F.zeroifnull("count")
    viable_candidates = with_counts.filter(
        minhash.reached_by(shared_count, F.col("n_shingles"), shared_count)
    )
    return viable_candidates.withColumn("shared", shared_count).drop("count")


def _build_comparison_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split each bucket into tiles that pair every block of probes with every block of members.

    Probes, flagged by ``asks``, are the members outside the bucket's largest component by weight.
    """
    weights = candidates.select(
        "node", (F.col("n_shingles") + F.length("signature")).alias("weight")
    )
    by_component = members.join(weights, "node").groupBy("bucket", "component")
    bucket_stats = (
        by_component.agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("everyone"),
            (F.sum("weight") - F.max("weight")).alias("strays"),
            F.max_by("component", "weight").alias("main"),
        )
    )

    def explode_block_ids(weight_column: str, own_block_only: Column) -> Column:
        num_blocks = F.ceil(F.col(weight_column) / TILE_SIDE)
        own_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
        return F.explode(
            F.when(own_block_only, own_block).otherwise(
                F.sequence(F.lit(0), num_blocks - 1)
            )
        )

    unresolved = members.join(store(bucket_stats.filter("strays > 0")), "bucket").join(
        candidates, "node"
    )
    is_probe = F.expr("explode(if(component = main, array(false), array(true, false)))")
    return (
        unresolved.withColumn("asks", is_probe)
        .withColumn("across", explode_block_ids("strays", F.col("asks")))
        .withColumn("down", explode_block_ids("everyone", ~F.col("asks")))
        .withColumn("tile", F.concat_ws(" ", "bucket", "across", "down"))
    )


def _find_spanning_links(
    tile: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over components connected by verified matches."""
    column_names = "asks", "component", "n_shingles", "shared"
    is_probe, components, sizes, shared_counts = (
        np.array(tile[name]) for name in column_names
    )
    signatures = from_binaries(tile["signature"])[0].reshape(-1, minhash.hashes)
    buckets = from_lists(tile["buckets"])[0].reshape(-1, minhash.bands)
    earlier_bands = buckets[:, : buckets[0].tolist().index(tile["bucket"][0].as_py())]

    for probe in np.flatnonzero(is_probe):
        can_match = minhash.reached_by(
            np.minimum(shared_counts[probe], shared_counts), sizes[probe], sizes
        )
        candidates = np.flatnonzero(
            can_match & ~is_probe & (components != components[probe])
        )
        # Compare each pair only in the first bucket it shares.
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        match_counts = (signatures[candidates] == signatures[probe]).sum(axis=1)
        candidates = candidates[match_counts >= minhash.least_agreement]
        if not len(candidates):
            continue
        candidate_shingles = tile["shingles"].take(candidates)
        in_intersection = np.asarray(
            pc.is_in(candidate_shingles.values, tile["shingles"][probe].values)
        )
        intersection_sizes = segment_sums(
            in_intersection, candidate_shingles.offsets.to_numpy()
        )
        matches = candidates[
            minhash.reached_by(intersection_sizes, sizes[probe], sizes[candidates])
        ]
        for component in np.unique(components[matches]):
            yield components[probe], component
            components[components == component] = components[probe]
