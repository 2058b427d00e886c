"""Line-level deduplication: remove blocks found in an earlier document, using pairwise alignment.

Candidate pairs come from hashes of line windows, which are unlikely to match by chance. A window is
one long line, or just enough consecutive short lines to reach the minimum block size. Each window
is matched only to its source, the first document that contains it. A passage quoted by a third of
the corpus therefore produces one pair per document, with no need for a frequency cutoff. Each pair
carries only the ranges that may overlap, so neither a document with many sources nor a long,
frequently quoted source is shuffled in full for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_lists,
)
from ledgerweave.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    MAX_ID,
    Columns,
    annotate,
    select_keyed_texts,
    map_rows,
    join_results,
)
from ledgerweave.llm.patience import align_with_moves, patience_diff
from ledgerweave.llm.sieve import build_bloom_predicate
from ledgerweave.llm.texts import WHITESPACE_BYTES
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.storage import store, store_with_cleanup

LINE_WINDOWS_SCHEMA = "stretches array<struct<hash long, start int, length int>>"
LINES_TYPE = "array<struct<place int, number int, hash long, size int>>"
EXCERPTS_SCHEMA = (
    "id long, version long, source_id long, source_version long, begin int, length int, "
    f"excerpt {LINES_TYPE}, loose {LINES_TYPE}"
)
BLOCKS_SCHEMA = "id long, version long, first_line int, last_line int, source_id long"

GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def remove_shared_blocks(
    documents: DataFrame,
    min_block_chars: int = 80,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id.

    For each of its runs of ``min_block_chars`` characters, a document is paired with the first
    document containing that run. These runs are removed regardless of position. Shorter runs are
    removed if patience diff aligns them, in order, with a paired document. Matching ignores
    leading and trailing whitespace and blank lines; blank lines are removed only inside a block.
    The first document containing a line always keeps it.

    The text column is replaced with the remaining text. ``removed_blocks`` lists each block's
    zero-based ``first_line`` and ``last_line`` and its ``source_id``; ``removed_chars`` is the
    number of characters removed. Null and empty texts are unchanged. Rows with the same id and
    text count as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash.
    """
    if min_block_chars < 1:
        raise ValueError("min_block_chars must be positive")
    texts = select_keyed_texts(documents, id_column, text)
    blocks = store_with_cleanup(
        documents.sparkSession, lambda: _find_duplicate_blocks(texts, min_block_chars)
    )
    deduped_text = F.when(F.isnull("blocks"), F.col("text")).otherwise(
        _remove_duplicate_blocks()
    )
    output_columns = {
        text: deduped_text,
        "removed_chars": F.zeroifnull(F.length("text") - F.length(deduped_text)).cast(
            "long"
        ),
        "removed_blocks": F.coalesce("blocks", F.array()),
    }
    return join_results(documents, blocks, id_column, text, output_columns)


def _remove_duplicate_blocks() -> Column:
    removed_indices = F.flatten(
        F.transform("blocks", lambda b: F.sequence(b.first_line, b.last_line))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]


def _hash_lines(texts: DataFrame) -> DataFrame:
    def build_line_struct(line: Column, line_number: Column) -> Column:
        size = F.length(line).alias("size")
        return F.struct(
            line_number.alias("number"), F.xxhash64(line).alias("hash"), size
        )

    whitespace = F.lit(WHITESPACE_BYTES.decode())
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, whitespace))
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line.size > 0
    )
    return texts.select(*DOCUMENT_KEY_COLUMNS, lines.alias("lines")).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )


def _build_line_windows(lines: pa.ListArray, least: int) -> Columns:
    """Build the shortest windows of ``least`` or more characters starting or ending at each line."""
    flat_lines = lines.flatten()
    offsets = sizes_to_offsets(lines.value_lengths().to_numpy())
    positions = np.arange(len(flat_lines))
    char_offsets = sizes_to_offsets(flat_lines.field("size").to_numpy())
    starts = np.append(
        positions,
        np.searchsorted(char_offsets, char_offsets[1:] - least, side="right") - 1,
    )
    ends = np.append(
        np.searchsorted(char_offsets, char_offsets[:-1] + least), positions + 1
    )
    doc_indices = np.tile(offsets_to_segment_ids(offsets), 2)
    in_bounds = np.flatnonzero(
        (starts >= offsets[doc_indices]) & (ends <= offsets[doc_indices + 1])
    )
    distinct = in_bounds[
        np.unique(starts[in_bounds] << 32 | ends[in_bounds], return_index=True)[1]
    ]
    starts = starts[distinct]
    ends = ends[distinct]
    doc_indices = doc_indices[distinct]

    hashes = _hash_ranges(flat_lines.field("hash").to_numpy(), starts, ends)
    columns = [hashes, starts - offsets[doc_indices], ends - starts]
    windows = pa.StructArray.from_arrays(columns, ["hash", "start", "length"])
    return [to_lists(windows, np.searchsorted(starts, offsets))]


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash for each range of ``hashes``."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base))
        for base in (GOLDEN_RATIO_64, GOLDEN_RATIO_64_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _find_duplicate_blocks(texts: DataFrame, least: int) -> DataFrame:
    build_windows = partial(_build_line_windows, least=least)
    hashed_docs = store(
        annotate(_hash_lines(texts), F.col("lines"), LINE_WINDOWS_SCHEMA, build_windows)
    )

    def align_pair(row: dict) -> Iterator[tuple]:
        source_id = None if row["source_id"] == MAX_ID else row["source_id"]
        line_ranges = list(_find_aligned_blocks(row["excerpt"], row["earlier"], least))
        if row["whole"]:
            line_ranges += _align_short_runs(row["excerpt"], row["loose"], row["whole"])
        for first_line, last_line in line_ranges:
            yield row["id"], row["version"], first_line, last_line, source_id

    block = F.struct("first_line", "last_line", "source_id")
    blocks = map_rows(
        _build_candidate_pairs(hashed_docs, least), BLOCKS_SCHEMA, align_pair
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    return blocks.agg(F.sort_array(F.collect_list(block)).alias("blocks"))


def _build_candidate_pairs(hashed_docs: DataFrame, least: int) -> DataFrame:
    """Build one row per document and source, with the lines to align.

    ``excerpt`` holds the document's lines and ``earlier`` the source's line hashes for the range
    that may overlap. ``loose`` holds the document's repeated short lines outside all duplicate
    windows. If the source contains any of them, ``whole`` holds all of the source's line hashes.
    """
    duplicate_windows = store(_find_duplicate_windows(hashed_docs))
    targets = hashed_docs.select(*DOCUMENT_KEY_COLUMNS, "lines").filter(
        build_bloom_predicate(duplicate_windows.select(*DOCUMENT_KEY_COLUMNS))
    )
    line_counts = _select_short_lines(hashed_docs, least).groupBy("hash").count()
    is_repeated = build_bloom_predicate(
        store(line_counts.filter("count > 1").select("hash"))
    )
    repeated_lines = (
        _select_short_lines(targets, least)
        .filter(is_repeated)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
    )
    targets = targets.join(
        repeated_lines.agg(F.collect_list("pos").alias("repeated")),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    excerpts = store(
        map_rows(
            targets.join(duplicate_windows, DOCUMENT_KEY_COLUMNS),
            EXCERPTS_SCHEMA,
            _build_excerpts,
        )
    )
    source_keys = ["source_id", "source_version"]
    sources = hashed_docs.select(*DOCUMENT_KEY_COLUMNS, "lines.hash").toDF(
        *source_keys, "earlier"
    )
    pairs = excerpts.join(
        sources.filter(build_bloom_predicate(excerpts.select(*source_keys))),
        source_keys,
    )
    all_source_hashes = F.when(
        F.arrays_overlap("loose.hash", "earlier"), F.col("earlier")
    )
    pairs = pairs.withColumn("whole", all_source_hashes)
    return pairs.withColumn("earlier", F.slice("earlier", F.col("begin") + 1, "length"))


def _select_short_lines(hashed_docs: DataFrame, least: int) -> DataFrame:
    lines = hashed_docs.select(*DOCUMENT_KEY_COLUMNS, F.posexplode("lines"))
    return lines.filter(F.col("col.size") < least).select(
        *DOCUMENT_KEY_COLUMNS, "pos", "col.hash"
    )


def _find_duplicate_windows(hashed_docs: DataFrame) -> DataFrame:
    """Collect each document's windows first seen in another, sorted by source and offset ``origin``."""
    windows = hashed_docs.select(*DOCUMENT_KEY_COLUMNS, F.inline("stretches"))
    first_occurrence = F.min(
        F.struct(*DOCUMENT_KEY_COLUMNS, F.col("start").alias("origin"))
    ).alias("source")
    window_stats = windows.groupBy("hash").agg(
        first_occurrence, F.count("*").alias("holders")
    )
    source_lookup = Lookup(
        window_stats.filter("holders > 1").drop("holders"), "hash", cut=store
    )
    matched = source_lookup.attach(
        windows.filter(build_bloom_predicate(source_lookup.table.select("hash"))),
        how="inner",
    )
    duplicates_by_doc = matched.filter(
        "source.id != id OR source.version != version"
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    window_struct = F.struct(
        "source.id", "source.version", "source.origin", "start", "length"
    )
    return duplicates_by_doc.agg(
        F.sort_array(F.collect_list(window_struct)).alias("inherited")
    )


def _build_excerpts(row: dict) -> Iterator[tuple]:
    """For each source, yield its line range and the document's lines to align against it."""

    def get_covered_positions(windows: list[dict]) -> set[int]:
        return {
            window["start"] + offset
            for window in windows
            for offset in range(window["length"])
        }

    def get_lines_at(positions: set[int]) -> list[dict]:
        return [
            {"place": position, **row["lines"][position]}
            for position in sorted(positions)
        ]

    uncovered_lines = get_lines_at(
        set(row["repeated"] or ()) - get_covered_positions(row["inherited"])
    )
    for source_key, group in groupby(
        row["inherited"], itemgetter(*DOCUMENT_KEY_COLUMNS)
    ):
        windows = list(group)
        begin = windows[0]["origin"]
        end = max(window["origin"] + window["length"] for window in windows)
        excerpt = get_lines_at(get_covered_positions(windows))
        yield row["id"], row[
            "version"
        ], *source_key, begin, end - begin, excerpt, uncovered_lines


def _align_short_runs(
    excerpt: list[dict], uncovered_lines: list[dict], source_hashes: list[int]
) -> Iterator[tuple]:
    """Yield the first and last line numbers of aligned runs of uncovered lines, of any length."""
    source_hash_set = set(source_hashes)
    common_lines = {
        line["place"]: line
        for line in uncovered_lines
        if line["hash"] in source_hash_set
    }
    lines = sorted([*excerpt, *common_lines.values()], key=itemgetter("place"))
    matches = patience_diff([line["hash"] for line in lines], source_hashes)
    aligned = [lines[i] for i in sorted(matches) if lines[i]["place"] in common_lines]
    for _, run in groupby(enumerate(aligned), lambda item: item[1]["place"] - item[0]):
        line_numbers = [line["number"] for _, line in run]
        yield line_numbers[0], line_numbers[-1]


def _find_aligned_blocks(
    excerpt: list[dict], source_hashes: list[int], least: int
) -> Iterator[tuple]:
    """Yield the first and last line numbers of each aligned block.

    A block must be contiguous in both documents and have ``least`` or more characters.
    """
    matches = align_with_moves([line["hash"] for line in excerpt], source_hashes)
    # Both offsets are constant within a run of lines that is contiguous in both documents.
    aligned = [
        (excerpt[i]["place"] - rank, matches[i] - rank, excerpt[i])
        for rank, i in enumerate(sorted(matches))
    ]
    for _, run in groupby(aligned, lambda item: item[:2]):
        block = [line for *_, line in run]
        if sum(line["size"] for line in block) >= least:
            yield block[0]["number"], block[-1]["number"]
