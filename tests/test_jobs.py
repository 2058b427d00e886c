"""End-to-end tests for the text file jobs and the CLI."""

import gzip
from pathlib import Path

import pytest

from ledgerweave import TransferGraph
from ledgerweave.jobs import exports, report
from ledgerweave.queries import structure
from ledgerweave.sources.sinks import OutputFolder
from ledgerweave.sources.tables import read_table
from ledgerweave.sources.text import read_lines, write_lines
from tests.comparing import assert_rows, collect_rows
from tests.ledgers import (
    SAMPLE_TRANSFERS,
    SAMPLE_WALLETS,
    timestamp_at,
    make_df,
    write_ledger,
)

OUTPUTS = dict(
    communities="communities.tsv", components="components.tsv", report="report.txt"
)


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    """Write the sample ledger as text files with a synthetic header and a malformed line."""
    wallet_lines = [
        "id\taddress",
        *[f"{id_}\t{address}" for id_, address in SAMPLE_WALLETS],
    ]
    transfer_lines = [
        "  ".join(map(str, [*row, "0xh"])) for row in SAMPLE_TRANSFERS
    ] + ["1\t2\tn/a"]
    paths = [tmp_path / "wallets.tsv", tmp_path / "transfers+1 %.tsv"]
    for path, lines in zip(paths, (wallet_lines, transfer_lines)):
        path.write_text("\n".join(lines))
    return list(map(str, paths))


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_report_resumes_after_failure_and_rerun_is_idempotent(
    spark, inputs, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("staged crash")

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged crash"):
        patch.setattr(OutputFolder, "tsv", simulate_crash)
        report.run_graph_report(spark, *inputs, str(output_dir))
    assert not (output_dir / "report.txt").exists()

    report_rows = collect_rows(report.run_graph_report(spark, *inputs, str(output_dir)))
    snapshot = snapshot_files(output_dir)
    assert len(read_output_lines(output_dir / "communities.tsv")) == 8
    assert "No route was asked for." in (output_dir / "report.txt").read_text()
    assert_rows(report.run_graph_report(spark, *inputs, str(output_dir)), report_rows)
    assert snapshot_files(output_dir) == snapshot


def test_strict_report_fails_on_malformed_transfer_line(spark, inputs, tmp_path):
    with pytest.raises(exports.MalformedLineError, match="bad_amount"):
        report.run_graph_report(
            spark, *inputs, f"{tmp_path}/out", report.ReportSettings(strict=True)
        )
    assert not (tmp_path / "out" / "transfers.parquet").exists()


def test_output_from_different_input_is_not_overwritten_or_reused(
    spark, inputs, tmp_path
):
    exports.ingest_export(spark, *inputs, f"{tmp_path}/out")
    assert_rows(TransferGraph.read(spark, f"{tmp_path}/out").wallets, SAMPLE_WALLETS)
    Path(inputs[0]).write_text("1\tZ")
    snapshot = snapshot_files(tmp_path)
    for non_empty_dir in (tmp_path / "out", tmp_path):
        with pytest.raises(FileExistsError):
            exports.ingest_export(spark, *inputs, str(non_empty_dir))
    assert snapshot_files(tmp_path) == snapshot


def test_normalization_preserves_full_lines_and_is_idempotent(spark, tmp_path):
    long_field = "x" * 100_000
    (tmp_path / "a.txt").write_bytes(
        f" 1 \u200bA \r\n\n2\t\t{long_field}\xa0end".encode()
    )
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"1 2\n"))
    first_paths = exports.normalize_export(
        spark, f"{tmp_path}/a.txt", f"{tmp_path}/*.gz", f"{tmp_path}/1"
    )
    second_paths = exports.normalize_export(
        spark, *first_paths.values(), f"{tmp_path}/2"
    )
    expected = ["1\t\u200bA", "", f"2\t{long_field}\tend"]
    for output_paths in (first_paths, second_paths):
        assert_rows(
            read_lines(spark, output_paths["wallets"]),
            [("a.txt", line) for line in expected],
        )
        assert_rows(read_lines(spark, output_paths["transfers"]), [("b.gz", "1\t2")])


def test_rejected_file_is_reported_when_invalid_column_is_not_selected(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good").write_text("1\t2\t1e-3\t0.5\th\n")
    (tmp_path / "in" / "bad").write_text("3\t4\t1\t0.5\th\n5\t6\t1\tx\th\n")
    loaded_df = exports.load_transfers(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(loaded_df.select("src"), [(1,)])
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused_files.parquet")
    assert_rows(rejected_df, [("bad", 1, "5\t6\t1\tx\th", "bad_fee")])
    with pytest.raises(exports.MalformedLineError, match="bad_fee in bad"):
        exports.load_transfers(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)


def test_saved_id_ranges_share_boundaries_and_keep_isolated_wallets(
    spark, odd_ledger, tmp_path
):
    structure.id_range_subgraph(spark, odd_ledger, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/wallets.parquet").select("bucket", "id")
    bucket_assignments = [
        (bucket, 21 * bucket + offset) for bucket in range(5) for offset in range(22)
    ]
    assert_rows(
        saved_df, [(bucket, id_) for bucket, id_ in bucket_assignments if id_ < 95]
    )


@pytest.mark.parametrize("partitions", [1, 3, 20])
def test_preserves_leading_byte_order_marks_for_any_partition_count(
    spark, tmp_path, partitions
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    rows = [
        ("lone", f"{bom}1\tA"),
        ("bare", bom),
        ("mixed", "plain"),
        ("mixed", bom * 2),
    ]
    rows += [("many", f"{bom}{index // 2}") for index in range(30)]
    write_lines(
        make_df(spark, "wallet_lines", rows).repartition(partitions),
        f"{tmp_path}/lines",
    )
    assert_rows(read_lines(spark, f"{tmp_path}/lines"), rows)


def test_ingest_reads_each_input_once(
    spark, inputs, tmp_path, monkeypatch, count_reads
):
    tracked_inputs = {path: count_reads(read_lines(spark, path)) for path in inputs}
    monkeypatch.setattr(exports, "read_lines", lambda _, path: tracked_inputs[path][0])
    exports.ingest_export(spark, *inputs, f"{tmp_path}/out")
    assert [read_counter.value for _, read_counter in tracked_inputs.values()] == [9, 9]


def test_same_named_files_in_different_directories_load_independently(spark, tmp_path):
    src_by_file = {
        "a.tsv": "1",
        "d1/part-0.tsv": "2",
        "d2/part-0.tsv": "x",
        "d2/day=3/b.tsv": "4",
    }
    for name, src in src_by_file.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(f"{src}\t9\t1\t1\th\n")
    glob_df = exports.load_transfers(
        spark, f"{tmp_path}/in/d*/part-0.tsv", f"{tmp_path}/1"
    )
    assert_rows(glob_df.select("file_name", "src"), [("d1/part-0.tsv", 2)])
    recursive_df = exports.load_transfers(spark, f"{tmp_path}/in", f"{tmp_path}/2")
    expected = [(name, int(src)) for name, src in src_by_file.items() if src != "x"]
    assert_rows(recursive_df.select("file_name", "src"), expected)


@pytest.fixture
def eight_wallets(tmp_path_factory) -> str:
    """Write the sample ledger with a feed that merges its two components and updates an address."""
    tables = {
        "wallets": SAMPLE_WALLETS,
        "transfers": [
            (*row, f"0x{index}") for index, row in enumerate(SAMPLE_TRANSFERS)
        ],
        "transfer_feed": [
            (8, 2, 50, 1, "0xnew", None, timestamp_at(0), timestamp_at(0))
        ],
        "wallet_updates": [(0, 8, "Z", False, timestamp_at(0))],
    }
    return write_ledger(tmp_path_factory.mktemp("eight"), tables)


def test_report_writes_outputs_to_configured_directories(spark, inputs, tmp_path):
    output_dirs = {f"{name}_output": f"{tmp_path}/{name}" for name in OUTPUTS}
    report.run_graph_report(
        spark, *inputs, f"{tmp_path}/out", report.ReportSettings(**output_dirs)
    )
    for dir_name, file_name in OUTPUTS.items():
        assert (tmp_path / dir_name / file_name).exists() and not (
            tmp_path / "out" / file_name
        ).exists()
