"""Read and write headerless text as ``file_name, line`` rows, and parse wallets and transfers."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerweave.functions.fields import as_finite, as_long, field, single_tabs
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sizes import fixed_partitions
from ledgerweave.plans.storage import store
from ledgerweave.sources import files

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory tree or glob as ``file_name, line`` rows, keeping blank lines.

    ``file_name`` is relative to the input folder, or to the last folder before any wildcard. For
    folders written by ``write_lines``, the original source file names are preserved.
    """
    if any(
        file_name.startswith("file_name=")
        for file_name in files.list_child_names(spark, path)
    ):
        raw_lines = spark.read.schema("value string, file_name string").text(path)
        file_name = F.coalesce("file_name", F.lit(""))
    else:
        raw_lines = spark.read.text(path, recursiveFileLookup=True)
        file_name = _relative_file_path(
            files.depth(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
        )
    return raw_lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def _relative_file_path(depth: int) -> Column:
    """Strip the first ``depth`` folders from a row's file path, always keeping the base name."""
    prefix_pattern = rf"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/"
    relative_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text partitioned by ``file_name``, so large files are written in parallel."""
    has_bom = F.startswith("line", F.lit(BYTE_ORDER_MARK)).eqNullSafe(True)
    observation = Observation()
    _append_lines(
        lines.observe(observation, F.count_if(has_bom).alias("marked")).filter(
            ~has_bom
        ),
        path,
    )
    if observation.get["marked"]:
        _append_lines(_prepend_byte_order_marks(lines.filter(has_bom)), path)


def _append_lines(lines: DataFrame, path: str) -> None:
    writer = lines.select("line", "file_name").write.option("maxRecordsPerFile", 0)
    writer.mode("append").partitionBy("file_name").text(path)


def _prepend_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Prepend an extra byte order mark to each part file, since readers strip the leading one."""
    num_partitions = fixed_partitions(lines.sparkSession)
    bucketed = lines.withColumn("part", F.pmod(F.hash("line"), F.lit(num_partitions)))
    row_number = F.row_number().over(
        Window.partitionBy("part", "file_name").orderBy("line")
    )
    numbered = bucketed.repartitionById(num_partitions, "part").withColumn(
        "place", row_number
    )
    bom_prefix = F.when(F.col("place") == 1, BYTE_ORDER_MARK).otherwise("")
    numbered = numbered.withColumn("line", F.concat(bom_prefix, "line"))
    return numbered.sortWithinPartitions("file_name", "place")


def normalize_delimiters(lines: DataFrame) -> DataFrame:
    """Trim each line and delimit its fields with single tabs. Blank lines are preserved."""
    return lines.withColumn("line", single_tabs(F.col("line")))


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines with typed fields and a rejection ``reason``, which is null for valid lines."""

    lines: DataFrame

    def stored(self) -> ParsedLines:
        """Materialize to a scratch table to avoid reparsing. Only invalid lines keep raw text."""
        line_if_invalid = F.when(F.isnotnull("reason"), F.col("line"))
        return ParsedLines(store(self.lines.withColumn("line", line_if_invalid)))

    def accepted(self) -> DataFrame:
        """Return the parsed fields of each valid line."""
        return self.lines.filter("reason IS NULL").drop("file_name", "line", "reason")

    def rejected(self) -> DataFrame:
        """Return ``file_name, line, reason`` for each invalid line."""
        return self.lines.filter("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        )

    def refused_files(self) -> DataFrame:
        """Return each file with invalid lines, their count, and one sample line with its reason."""
        rejected_by_file = self.rejected().groupBy("file_name")
        summary = rejected_by_file.agg(
            F.count("*").alias("bad_lines"),
            F.min(F.struct("line", "reason")).alias("example"),
        )
        return summary.select("file_name", "bad_lines", "example.*")

    def outside(self, rejected_files: DataFrame) -> DataFrame:
        """Return ``file_name`` and the parsed fields, excluding lines from ``rejected_files``."""
        rejected_lookup = Lookup(rejected_files.select("file_name"), "file_name")
        return rejected_lookup.attach(self.lines, how="left_anti").drop(
            "line", "reason"
        )


def parse_wallets(lines: DataFrame, any_white_space: bool = False) -> ParsedLines:
    """Parse ``id, address``. Quotes are treated as literals, and extra fields are ignored.

    Fields are split on every tab and are not trimmed. If ``any_white_space`` is set, any run of
    whitespace is a delimiter.
    """
    field_specs = [
        _Field("id", as_long, "bad_id"),
        _Field("address", None, "missing_address"),
    ]
    return _parse(lines, field_specs, any_white_space)


def parse_transfers(lines: DataFrame, any_white_space: bool = False) -> ParsedLines:
    """Parse ``src, dst, amount, fee, tx_hash`` and an optional ``asset``; see ``parse_wallets``."""
    field_specs = [
        _Field("src", as_long, "bad_src"),
        _Field("dst", as_long, "bad_dst"),
        _Field("amount", as_finite, "bad_amount"),
        _Field("fee", as_finite, "bad_fee"),
        _Field("tx_hash", None, "missing_hash"),
        _Field("asset", None, None),
    ]
    return _parse(lines, field_specs, any_white_space)


class _Field(NamedTuple):
    name: str
    convert: Callable[[Column], Column] | None
    reason_if_null: str | None


def _parse(
    lines: DataFrame, field_specs: list[_Field], any_white_space: bool
) -> ParsedLines:
    line = single_tabs(F.col("line")) if any_white_space else F.col("line")
    columns, null_checks = {}, []
    for index, (name, convert, reason) in enumerate(field_specs):
        raw_value = field(F.col("fields"), index)
        columns[name] = convert(raw_value) if convert else raw_value
        if reason:
            null_checks.append(F.when(F.col(name).isNull(), reason))
    # Exploding a single-element array makes Spark split each line only once. As a plain column,
    # the split expression would be inlined into every filter on a field.
    tokenized = lines.select(
        "file_name", "line", F.explode(F.array(F.split(line, "\t"))).alias("fields")
    )
    typed = tokenized.withColumns(columns).drop("fields")
    return ParsedLines(typed.withColumn("reason", F.coalesce(*null_checks)))
