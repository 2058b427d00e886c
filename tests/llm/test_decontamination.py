import random
from itertools import combinations

from ledgerweave.llm import decontamination
from ledgerweave.llm.decontamination import SpacedSeeds, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def overlaps(text: str, item: str) -> bool:
    text_words = text.split()
    item_words = item.split()
    return any(
        sum(a != b for a, b in zip(text_words[i : i + 13], item_words[j : j + 13])) <= 2
        for i in range(len(text_words) - 12)
        for j in range(len(item_words) - 12)
    )


def test_default_masks_tolerate_all_allowed_substitutions():
    masks, window, substitutions = SpacedSeeds()
    placements = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for changed_positions in combinations(range(window), substitutions):
        assert any(placement.isdisjoint(changed_positions) for placement in placements)


def test_contamination_matches_brute_force_with_saturated_filter(
    large_data_spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BITS", 512)
    rng = random.Random(1)
    items = [prose(rng, rng.randint(13, 24)) for _ in range(6)]
    texts = []
    for _ in range(200):
        quoted_words = rng.choice(items).split()[rng.randrange(5) :]
        for i in rng.sample(range(len(quoted_words)), rng.randrange(6)):
            quoted_words[i] = "other"
        texts.append(
            " ".join([prose(rng, rng.randrange(4)), *quoted_words, prose(rng, 2)])
        )
    benchmark_df = table(large_data_spark, enumerate(items), ITEM_SCHEMA)
    rows = collect_sorted(
        find_contamination(make_documents(large_data_spark, texts), benchmark_df)
    )
    expected = [
        [n for n, item in enumerate(items) if overlaps(text, item)] for text in texts
    ]
    assert [row.item_ids for row in rows] == expected
    assert [row.contaminated for row in rows] == list(map(bool, expected))
    assert 25 < expected.count([]) < 175, "the cases should fall on both sides"


def test_handles_formatting_short_items_and_edge_case_rows(spark):
    rng = random.Random(2)
    long_item = prose(rng, 20)
    short_item = prose(rng, 8)
    null_id_item = prose(rng, 15)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "too few words"),
        (4, None),
        (None, null_id_item),
    ]
    cases = {
        f"{prose(rng, 90_000)} “{long_item.upper().replace(' ', ', ')}”": [
            (1, 90_000, 90_019)
        ],
        f"a b {short_item} c": [(2, 2, 9)],
        short_item.rpartition(" ")[0] + " other": [],
        " ".join(long_item.split()[:9]) + " " + prose(rng, 20): [],
        "too few words": [],
        null_id_item: [(None, 0, 14)],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    result_df = find_contamination(
        make_documents(spark, cases), table(spark, items, ITEM_SCHEMA)
    )
    assert [row.overlaps for row in collect_sorted(result_df)] == list(cases.values())


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents(spark, EDGE_CASE_TEXTS), table(spark, [], ITEM_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(
        EDGE_CASE_TEXTS
    )
