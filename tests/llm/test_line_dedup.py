import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerweave.llm.line_dedup import remove_shared_blocks
from ledgerweave.llm.patience import align_with_moves, patience_diff
from tests.llm.corpora import make_documents, collect_sorted, prose, table

LINE_IDS_STRATEGY = st.lists(st.integers(0, 12), max_size=30)


@settings(deadline=None, database=None)
@given(LINE_IDS_STRATEGY, LINE_IDS_STRATEGY)
def test_diff_preserves_order_and_move_detection_matches_remaining_lines(
    later, earlier
):
    matches = patience_diff(later, earlier)
    with_moves = align_with_moves(later, earlier)
    earlier_indices = [matches[i] for i in sorted(matches)]
    assert earlier_indices == sorted(set(earlier_indices))
    assert matches.items() <= with_moves.items()
    assert all(later[i] == earlier[j] for i, j in with_moves.items())
    assert set(with_moves) == {i for i, line in enumerate(later) if line in earlier}


def test_patience_diff_matches_repeated_lines_between_unique_anchors():
    assert patience_diff("xA--By", "--zA--B") == {1: 3, 2: 4, 3: 5, 4: 6}


def test_long_lines_are_kept_only_in_first_document(large_data_spark):
    rng = random.Random(1)
    line_pool = [prose(rng, 20) for _ in range(400)]
    doc_lines = [rng.choices(line_pool, k=rng.randrange(12)) for _ in range(120)]
    doc_lines = [
        lines + line_pool[:1] * (i % 3 == 0) for i, lines in enumerate(doc_lines)
    ]
    doc_lines += [doc_lines[5]] * 80 + [line_pool[::-1] * 10]
    seen, expected = set(), []
    for lines in doc_lines:
        expected.append("\n".join(line for line in lines if line not in seen))
        seen.update(lines)
    texts = ["\n".join(lines) for lines in doc_lines]
    rows = collect_sorted(remove_shared_blocks(make_documents(large_data_spark, texts)))
    assert [row.text for row in rows] == expected
    assert [row.removed_chars for row in rows] == [
        len(a) - len(b) for a, b in zip(texts, expected)
    ]


def test_short_lines_are_removed_only_within_shared_blocks(spark):
    block = [f"short line number {n}" for n in range(6)]
    first = "\n".join(["Menu", "intro", *block, "Bye"])
    scattered = "\n".join(["Menu", "own", *block[::2], "own too", block[1], "Bye"])
    padded = "\n".join(
        ["mine", "", *[f"  {line}\r\n" for line in block], "mine too", "Menu"]
    )
    rows = collect_sorted(
        remove_shared_blocks(make_documents(spark, [first, scattered, padded]))
    )
    assert [row.text for row in rows] == [first, scattered, "mine\n\n\nmine too\nMenu"]
    assert [row.removed_blocks for row in rows] == [[], [], [(2, 12, 0)]]


def test_short_aligned_runs_are_removed_between_paired_documents(spark):
    passage = prose(random.Random(4), 30)
    first = f"Menu\nintro\n{passage}\noutro\nShare\nBye"
    paired = f"Menu\nmine\n{passage}\nmine too\nShare\nBye"
    unpaired = "Menu\nown\nShare\nBye"
    rows = collect_sorted(
        remove_shared_blocks(make_documents(spark, [first, paired, unpaired]))
    )
    assert [row.text for row in rows] == [first, "mine\nmine too", unpaired]
    assert rows[1].removed_blocks == [(0, 0, 0), (2, 2, 0), (4, 5, 0)]


def brute_force_deduplicate_lines(texts: list[str], least: int = 80) -> list[str]:
    """Remove long blocks found in an earlier text, plus any lines that align with that text."""
    first_doc_by_block, deduplicated = {}, []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        spans = [range(*bounds) for bounds in combinations(range(len(lines) + 1), 2)]
        spans = {span: tuple(lines[i] for i in span) for span in spans}
        removed = {
            i
            for span, block in spans.items()
            if block in first_doc_by_block
            for i in span
        }
        unmatched, shared_by_source = set(range(len(lines))) - removed, {}
        for span, block in spans.items():
            if (
                block in first_doc_by_block
                and min(len("".join(block[1:])), len("".join(block[:-1]))) < least
            ):
                shared_by_source.setdefault(first_doc_by_block[block], set()).update(
                    span
                )
        for source_id, shared in shared_by_source.items():
            source_lines = texts[source_id].split("\n")
            positions = sorted(
                shared | {i for i in unmatched if lines[i] in source_lines}
            )
            removed.update(
                positions[i]
                for i in patience_diff([lines[i] for i in positions], source_lines)
            )
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
        for block in spans.values():
            if sum(map(len, block)) >= least:
                first_doc_by_block.setdefault(block, doc_id)
    return deduplicated


def test_deduplication_of_short_line_blocks_matches_brute_force(large_data_spark):
    rng = random.Random(3)
    line_pool = [f"{prose(rng, rng.randint(1, 5))} {i}" for i in range(60)]
    blocks = [rng.sample(line_pool, rng.randint(2, 7)) for _ in range(30)]
    # The first text has every line but no block, so matching single lines picks the wrong source.
    texts = ["\n".join(f"{line}\nentry {i}" for i, line in enumerate(line_pool))]
    for i in range(80):
        sampled_blocks = rng.choices(blocks, k=rng.randint(1, 4))
        texts.append(
            "\n".join(line for block in sampled_blocks for line in [*block, f"own {i}"])
        )
    rows = collect_sorted(remove_shared_blocks(make_documents(large_data_spark, texts)))
    assert [row.text for row in rows] == brute_force_deduplicate_lines(texts)
    assert sum(bool(row.removed_blocks) for row in rows) > 40


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    line = prose(random.Random(2), 30)
    rows = [
        (None, line),
        (5, line),
        (5, line),
        (6, f"{line}\nrest"),
        (6, f"{line}\nrest"),
    ]
    deduplicated = collect_sorted(
        remove_shared_blocks(table(spark, [*rows, (7, None), (8, "")]))
    )
    assert [row.text for row in deduplicated] == [
        line,
        line,
        "rest",
        "rest",
        None,
        "",
        "",
    ]
