import random
from itertools import combinations

import pytest

from ledgerweave.llm import near_duplicates
from ledgerweave.llm.minhash import MinHash
from ledgerweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgerweave.llm.stars import star_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
    tokenize_words,
)


def reference_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, shingle_size) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (tokenize_words(text, lower=True) for text in texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = reference_component_ids(range(len(texts)), edges)
    return [
        (len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    ]


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"changed{rng.random()}"
    return " ".join(words)


def test_finds_connected_components_of_chains_hubs_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(999, n) for n in range(800, 999)]
    edges += [(rng.randrange(200, 700), rng.randrange(200, 700)) for _ in range(300)]
    edges += [(5, 5), (7, 6)]
    actual = star_components(table(spark, edges, "a long, b long")).collect()
    expected = reference_component_ids(range(1_000), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_groups_match_brute_force_with_skewed_buckets(large_data_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 3_000)
    rng = random.Random(2)
    base = prose(rng, 100)
    passage = prose(rng, 60)
    chain = [prose(rng, 80)]
    for _ in range(6):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [mutate_text(rng, base, rng.randint(1, 4)) for _ in range(90)]
    texts += [f"{passage} {prose(rng, rng.randint(4, 30))}" for _ in range(60)]
    texts += (
        [prose(rng, 30)] * 100 + chain + EDGE_CASE_TEXTS * 2 + ["A b", "a B", "É", "é"]
    )
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(large_data_spark, texts), MinHash(shingle_words=4)
    )
    assert [row[2:] for row in collect_sorted(groups_df)] == reference_duplicate_groups(
        texts, 4
    )


def test_finds_duplicate_pairs_not_involving_bucket_representatives(spark):
    rng = random.Random(3)
    passage = prose(rng, 120)
    texts = [f"{passage} {prose(rng, 22)}" for _ in range(40)]
    texts += [f"{text} tail" for text in texts[20:]]
    groups_df = near_duplicate_groups(
        make_documents(spark, texts, 1), MinHash(bands=4, band_size=1)
    )
    assert [row[2:] for row in collect_sorted(groups_df)] == reference_duplicate_groups(
        texts, 5
    )


@pytest.mark.parametrize("shared, linked", [(80, True), (79, False)])
def test_similarity_threshold_is_inclusive(shared, linked):
    assert MinHash().reached_by(shared, 100, shared) == linked


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    a, b, c = (prose(random.Random(seed), 50) for seed in range(3))
    rows = [(7, a, "x"), (7, a, "x"), (7, b, "y"), (9, f"{a} z", None), (None, b, "y")]
    rows += [(None, c, "z"), (3, None, None), (4, "", None)]
    docs_df = table(spark, rows, "doc_id long, text string, place string")
    component_ids = {
        row[:2]: row.component_id for row in near_duplicate_groups(docs_df).collect()
    }
    assert [component_ids[row[:2]] for row in rows] == [7, 7, 7, 7, 7, None, 3, 4]
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert sorted(map(rows.index, map(tuple, deduplicated))) == [0, 2, 5, 6, 7]
