"""Match each wallet to another wallet with a similar set of counterparties."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.functions.chance import uniform
from ledgerweave.graph import add_reverse_edges, stack_rows, undirected_links
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.ordered import get_top_n_per_group
from ledgerweave.plans.storage import discard, store, store_with_cleanup

TREES_PER_ROUND = 12
MAX_BUCKET_SIZE = 48
PART_SIZE = 1024

# A bottom-k sketch holds a wallet's neighbours with the smallest hashes. By Hoeffding's bound, the
# overlap ratio of two sketches underestimates the similarity by more than the error margin with
# probability at most 1e-9.
SKETCH_SIZE = 64
SKETCH_ERROR_MARGIN = math.sqrt(math.log(1e9) / (2 * SKETCH_SIZE))


def find_similar_wallets(
    transfers: DataFrame,
    min_similarity: float = 0.5,
    min_neighbours: int = 3,
    min_improvement: float = 0.1,
    convergence_threshold: float = 0.02,
) -> DataFrame:
    """Return ``id, match_id, similarity``: the best match found and its exact Jaccard similarity.

    Wallets with identical neighbour sets are matched first and deduplicated. Each tree of a MinHash
    LSH forest randomly permutes a wallet's neighbours, and every prefix of that permutation is a
    bucket key. An oversized bucket is split by extending the prefix until it is small enough to
    compare all its members pairwise. Trees are added in rounds until the fraction of matches that
    improve by more than ``min_improvement`` is at most ``convergence_threshold``, so harder inputs
    get more trees. Ranking and convergence use only exact similarities of full neighbour sets.
    """

    def search() -> DataFrame:
        links = add_reverse_edges(undirected_links(transfers)).selectExpr(
            "src AS id", "dst AS neighbour"
        )
        edges = store(links)
        wallets = store(_build_sketches(edges, min_neighbours))
        exact_matches = wallets.filter("id != match_id").withColumn(
            "similarity", F.lit(1.0)
        )
        representatives = Lookup(wallets.filter("id = match_id").drop("match_id"), "id")
        parts = Lookup(
            _split_neighbour_lists(edges, representatives), "id", "part", cut=store
        )

        matches = _symmetrize_pairs(exact_matches).withColumn("round", F.lit(0))
        for round_index in count():
            trees = range(
                round_index * TREES_PER_ROUND, (round_index + 1) * TREES_PER_ROUND
            )
            assignments = store(_assign_lsh_buckets(parts.table, trees))
            pairs = store(
                _generate_candidate_pairs(
                    representatives.attach(assignments), min_similarity
                )
            )
            new_matches = _compute_exact_similarity(pairs, parts).filter(
                F.col("similarity") >= min_similarity
            )
            matches = matches.unionByName(
                _symmetrize_pairs(new_matches).withColumn("round", F.lit(round_index))
            )
            matches = store(_select_best_matches(matches, "round"))
            discard(assignments, pairs)
            if (
                _compute_improved_fraction(matches, round_index, min_improvement)
                <= convergence_threshold
            ):
                return _select_best_matches(matches.drop("round"))

    return store_with_cleanup(transfers.sparkSession, search)


def _build_sketches(edges: DataFrame, min_neighbours: int) -> DataFrame:
    """Return ``id, size, sketch`` and ``match_id``, the smallest id with the same neighbours."""
    hashed = edges.withColumn("mark", F.xxhash64("neighbour"))
    bottom_k = get_top_n_per_group(hashed, ["id"], ["mark"], SKETCH_SIZE).groupBy("id")
    sketches = bottom_k.agg(F.sort_array(F.collect_list("neighbour")).alias("sketch"))
    sizes = hashed.groupBy("id").agg(
        F.count("*").alias("size"), F.bit_xor("mark").alias("digest")
    )
    wallets = store(sizes.filter(F.col("size") >= min_neighbours).join(sketches, "id"))
    representatives = wallets.groupBy("size", "digest", "sketch").agg(
        F.min("id").alias("match_id")
    )
    return (
        Lookup(representatives, "size", "digest", "sketch")
        .attach(wallets)
        .drop("digest")
    )


def _part_count(size: str) -> Column:
    """Return the number of parts to split a neighbour list into.

    It is a power of two, so each part of a wallet can overlap only one part of a smaller wallet.
    """
    return F.pow(2, F.ceil(F.log2(F.ceil(F.col(size) / PART_SIZE)))).cast("long")


def _split_neighbour_lists(edges: DataFrame, wallets: Lookup) -> DataFrame:
    """Hash-partition each wallet's neighbours into ``id, size, part, neighbours`` rows.

    A hub's full list would not fit in one row. ``busy`` lists the neighbours whose degree exceeds
    ``MAX_BUCKET_SIZE``.
    """
    degree_flags = edges.groupBy("neighbour").agg(
        (F.count("*") > MAX_BUCKET_SIZE).alias("busy")
    )
    flagged_edges = Lookup(degree_flags.filter("busy"), "neighbour").attach(edges)
    edges_with_size = wallets.attach(flagged_edges, how="inner", size="size")
    part = F.pmod(F.xxhash64("neighbour"), _part_count("size")).alias("part")
    return edges_with_size.groupBy("id", "size", part).agg(
        F.expr("collect_list(neighbour) AS neighbours"),
        F.expr("collect_list(neighbour) FILTER (WHERE busy) AS busy"),
    )


def _orders(parts: DataFrame, trees: range) -> DataFrame:
    """Return ``id, size, tree, order``: a prefix of each wallet's sorted neighbour hashes per tree.

    The prefix stops at ``quiet``, the hash of the first low-degree neighbour, whose bucket is
    guaranteed to be within the size limit.
    """

    def hash_neighbours(neighbours: Column) -> Column:
        return F.transform(
            neighbours, lambda neighbour: F.xxhash64("tree", F.xxhash64(neighbour))
        )

    def select_prefix(df: DataFrame, hashes: Column) -> DataFrame:
        eligible_hashes = F.filter(
            hashes, lambda x: F.isnull("quiet") | (x <= F.col("quiet"))
        )
        prefix = F.slice(F.sort_array(eligible_hashes), 1, SKETCH_SIZE).alias("order")
        return df.select("id", "size", "tree", "quiet", prefix)

    tree_parts = parts.withColumn("others", F.array_except("neighbours", "busy"))
    tree_parts = tree_parts.withColumn("tree", F.explode(F.lit(list(trees))))
    tree_parts = tree_parts.withColumn(
        "quiet", F.array_min(hash_neighbours(F.col("others")))
    )
    candidate_hashes = F.array_compact(
        F.array_append(hash_neighbours(F.col("busy")), F.col("quiet"))
    )
    prefixes = select_prefix(tree_parts, candidate_hashes)
    is_single_part = _part_count("size") == 1
    merged_parts = (
        prefixes.filter(~is_single_part)
        .groupBy("id", "size", "tree")
        .agg(
            F.min("quiet").alias("quiet"),
            F.flatten(F.collect_list("order")).alias("order"),
        )
    )
    return prefixes.filter(is_single_part).union(
        select_prefix(merged_parts, F.col("order"))
    )


def _assign_lsh_buckets(parts: DataFrame, trees: range) -> DataFrame:
    """Return ``bucket, id``: each wallet's first bucket within the size limit in every tree.

    The lowest-degree wallet of the oversized parent bucket is also added, since it is the best
    candidate for members whose remaining neighbours are not shared with any other wallet.
    """
    depths = F.explode(F.sequence(F.lit(1), F.size("order")))
    prefixes = (
        _orders(parts, trees)
        .withColumn("depth", depths)
        .selectExpr(
            "* EXCEPT (quiet, order)",
            "xxhash64(slice(order, 1, depth)) AS bucket",
            "element_at(order, depth) <=> quiet AS small",
        )
    )
    is_small_root = F.expr("small AND depth = 1")
    min_degree_id = F.min_by("id", F.col("size") + uniform("bucket", "id")).alias(
        "guest"
    )
    possibly_oversized = prefixes.filter("NOT small")
    buckets = possibly_oversized.groupBy("bucket").agg(
        min_degree_id, F.count("*").alias("members")
    )
    oversized = Lookup(
        buckets.filter(F.col("members") > MAX_BUCKET_SIZE).drop("members"), "bucket"
    )
    leaf_buckets = (
        oversized.attach(prefixes.filter(~is_small_root))
        .groupBy("id", "tree")
        .agg(
            F.expr("min_by(bucket, depth) FILTER (WHERE guest IS NULL) AS bucket"),
            F.expr("max_by(guest, depth) FILTER (WHERE guest != id) AS guest"),
        )
    )
    assignments = leaf_buckets.selectExpr(
        "coalesce(bucket, xxhash64(id, tree)) AS bucket",
        "explode(array(id, guest)) AS id",
    )
    return (
        assignments.dropna()
        .distinct()
        .union(prefixes.filter(is_small_root).select("bucket", "id"))
    )


def _generate_candidate_pairs(
    assignments: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each bucket's candidate pairs and their sketch overlap, lower-degree wallet first."""
    members = F.sort_array(F.collect_list(F.struct("size", "id", "sketch"))).alias(
        "members"
    )
    exploded = (
        assignments.groupBy("bucket")
        .agg(members)
        .select("members", F.posexplode("members"))
    )
    pairs = exploded.selectExpr(
        "col AS a", "explode(slice(members, pos + 2, size(members))) AS b"
    )
    overlaps = pairs.selectExpr(
        "a.id",
        "a.size",
        "b.id AS match_id",
        "b.size AS match_size",
        "size(array_intersect(a.sketch, b.sketch)) AS shared",
    )
    sketch_bound = F.least(
        F.col("shared") / SKETCH_SIZE + SKETCH_ERROR_MARGIN, F.expr("size / match_size")
    )
    upper_bound = F.when(F.col("match_size") > SKETCH_SIZE, sketch_bound).otherwise(
        _jaccard_similarity()
    )
    return overlaps.filter(upper_bound >= min_similarity).distinct()


def _compute_exact_similarity(pairs: DataFrame, parts: Lookup) -> DataFrame:
    """Add each pair's exact ``similarity``, reusing the overlap if both sketches are complete."""
    is_truncated = F.col("match_size") > SKETCH_SIZE
    pair_cols = ["id", "size", "match_id", "match_size"]
    part_indices = F.explode(F.sequence(F.lit(0), _part_count("match_size") - 1))
    probes = pairs.filter(is_truncated).select(
        *pair_cols, part_indices.alias("match_part")
    )
    probes = probes.withColumn("part", F.col("match_part") % _part_count("size"))
    probes = parts.attach(probes, how="inner", ours="neighbours")
    probes = parts.attach(
        probes, ["match_id", "match_part"], "inner", theirs="neighbours"
    )
    intersection_size = F.sum(F.size(F.array_intersect("ours", "theirs"))).alias(
        "shared"
    )
    overlaps = pairs.filter(~is_truncated).unionByName(
        probes.groupBy(*pair_cols).agg(intersection_size)
    )
    return overlaps.withColumn("similarity", _jaccard_similarity())


def _jaccard_similarity() -> Column:
    return F.expr("shared / (size + match_size - shared)")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = dict(id="id", match_id="match_id")
    reverse = dict(id="match_id", match_id="id")
    return pairs.select(stack_rows(forward, reverse), "similarity")


def _select_best_matches(matches: DataFrame, *group_cols: str) -> DataFrame:
    order_by = [F.desc("similarity"), "match_id"]
    return get_top_n_per_group(matches, ["id", *group_cols], order_by, 1).drop(
        "position"
    )


def _compute_improved_fraction(
    matches: DataFrame, current_round: int, min_improvement: float
) -> float:
    previous_best = F.max(
        F.when(F.col("round") < current_round, F.col("similarity")).otherwise(-1)
    )
    wallets = matches.groupBy("id").agg(
        (F.max("similarity") > previous_best + min_improvement).alias("improved")
    )
    return wallets.selectExpr("zeroifnull(avg(int(improved)))").first()[0]
