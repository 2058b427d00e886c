"""Output folders that make job reruns idempotent and never overwrite existing data."""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.plans.storage import new_scratch_path, scratch_scope
from ledgerweave.sources import files
from ledgerweave.sources.tables import table_path
from ledgerweave.sources.text import write_lines

JOB_MARKER_PREFIX = "_JOB-"


class OutputFolder:
    """Sink for one job on one input. Each output is committed in full or not at all.

    A marker file records a fingerprint of the job's name, settings and input files. A rerun with
    the same fingerprint keeps completed outputs and builds only the missing ones, which is why
    outputs are passed as callables. Any other non-empty folder is rejected, so previous results are
    neither overwritten nor mistaken for new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        inputs: Sequence[str],
        settings: object = "",
    ):
        self.spark = spark
        self._recipe = repr(
            (job, settings, _fingerprint_input_files(spark, inputs) if inputs else ())
        )
        self._claim(path)

    def _claim(self, path: str) -> None:
        self.path = path
        marker = JOB_MARKER_PREFIX + hashlib.sha256(self._recipe.encode()).hexdigest()
        existing_names = files.list_child_names(self.spark, path)
        if not existing_names:
            files.create_text(self.spark, self.path_of(marker), f"{self._recipe}\n")
        elif marker not in existing_names:
            raise FileExistsError(
                f"{path} holds the results of another job, input or setting; choose a new folder"
            )

    def or_at(self, path: str | None) -> OutputFolder:
        """Return a sink at ``path`` with the same job fingerprint, or self if ``path`` is None."""
        if path is None:
            return self
        sink = copy.copy(self)
        sink._claim(path)
        return sink

    @classmethod
    def for_tables(
        cls,
        spark: SparkSession,
        path: str | None,
        job: str,
        folder: str,
        *tables: str,
        settings: object = "",
    ) -> OutputFolder:
        """Create a sink for a job on ledger tables, in a new scratch folder if ``path`` is None."""
        if path is None:
            return cls(spark, new_scratch_path(spark, job), job, inputs=())
        return cls(
            spark, path, job, [table_path(folder, name) for name in tables], settings
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has_table(self, name: str) -> bool:
        return files.is_published(self.spark, table_path(self.path, name))

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``<name>.parquet`` and read it back. Scratch data from ``build_fn`` is released."""
        path, schema = table_path(self.path, name), None

        def write_parquet(staging: str) -> None:
            nonlocal schema
            with scratch_scope(self.spark):
                df = build_fn()
                schema = df.schema
                df.write.partitionBy(*partition_by).parquet(staging)
            if (
                partition_by
                and not self.spark.read.schema(schema).parquet(staging).inputFiles()
            ):
                # No partitions were written, so add an empty file for schema inference.
                df.limit(0).write.mode("append").parquet(staging)

        files.publish_once(self.spark, path, write_parquet)
        return self.spark.read.load(path, "parquet", schema)

    def tsv(self, name: str, df: DataFrame) -> str:
        """Write headerless, unquoted ``<name>.tsv`` with nulls as empty fields; return its path."""
        fields = [
            F.coalesce(F.col(column).cast("string"), F.lit("")) for column in df.columns
        ]
        path = self.path_of(f"{name}.tsv")
        files.publish_once(
            self.spark, path, df.select(F.concat_ws("\t", *fields)).write.text
        )
        return path

    def lines(self, name: str, df: DataFrame) -> str:
        """Write ``file_name, line`` rows as text files; return the folder path."""
        files.publish_once(
            self.spark, self.path_of(name), lambda staging: write_lines(df, staging)
        )
        return self.path_of(name)

    def document(self, name: str, build_fn: Callable[[], str]) -> str:
        """Write a small text file; return its path."""
        path = self.path_of(name)
        files.publish_once(
            self.spark,
            path,
            lambda staging: files.create_text(self.spark, staging, build_fn()),
        )
        return path


def _fingerprint_input_files(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Fingerprint input files by path, size and modification time, without reading them."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(listing.agg(F.count("*"), digest).first())
