"""Join a lookup table with unique keys to a DataFrame with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.plans.salting import Salting
from ledgerweave.plans.sizes import (
    get_broadcast_threshold,
    shuffle_partitions,
    estimate_total_bytes,
)
from ledgerweave.plans.storage import CheckpointFn, checkpoint, discard, measured

# Sampling only determines which keys are salted; every row is still joined.
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_SAMPLE_THRESHOLD = 10


class Lookup:
    """A materialized lookup table with unique keys, reusable across joins to skewed data.

    The table's size is measured as it is materialized. It is broadcast if it is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, a shuffle join with salted hot keys is used.

    ``counted`` is the total row count, or the number of rows where the ``count_if`` column is true.
    That column lets a loop check for convergence in the same pass, and is dropped from the table.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str,
        count_if: str | None = None,
        cut: CheckpointFn = checkpoint,
    ):
        count_expr = F.count_if(count_if) if count_if else F.count("*")
        table, stats = measured(
            cut, df, counted=count_expr, bytes=estimate_total_bytes(df)
        )
        self._saved = table
        self.table: DataFrame = table.drop(count_if) if count_if else table
        self.keys = list(keys)
        self.values = [name for name in self.table.columns if name not in keys]
        self.counted: int = stats["counted"]
        self.fits_in_memory: bool = stats["bytes"] <= get_broadcast_threshold(
            df.sparkSession
        )

    def discard(self) -> None:
        """Delete a stored table after its last use. Spark cleans up unused checkpoints itself."""
        discard(self._saved)

    @property
    def plain(self) -> DataFrame:
        """The table for unsalted joins to data without hot keys, broadcast if small enough."""
        return F.broadcast(self.table) if self.fits_in_memory else self.table

    def attach(
        self,
        df: DataFrame,
        on: str | Sequence[str] = (),
        how: str = "left",
        **aliases: str,
    ) -> DataFrame:
        """Join the lookup table to ``df``, whose ``on`` columns are the join keys.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Keyword arguments select and
        alias the added columns, as in ``payer_address="address"``; by default all are added. A
        table too large to broadcast needs an extra scan of ``df`` to detect hot keys, so
        materialize ``df`` first if it is expensive to compute.
        """
        on = [on] if isinstance(on, str) else list(on or self.keys)
        value_cols = aliases or dict(zip(self.values, self.values))
        return self._join(df, on, how, value_cols, self._salting(df.select(*on)))

    def attach_to_each(
        self, df: DataFrame, columns: Sequence[str] = ("src", "dst"), how: str = "left"
    ) -> DataFrame:
        """Join once with each of ``columns`` as the last join key, adding ``<column>_<value>``."""
        leading_keys = self.keys[:-1]
        salting = self._salting(df.select(*leading_keys, F.explode(F.array(*columns))))
        for column in columns:
            value_cols = {f"{column}_{name}": name for name in self.values}
            df = self._join(df, [*leading_keys, column], how, value_cols, salting)
        return df

    def _salting(self, keys_df: DataFrame) -> Salting | None:
        if self.fits_in_memory:
            return None
        num_partitions = shuffle_partitions(keys_df.sparkSession)
        return Salting(
            keys_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0),
            num_partitions,
            HOT_KEY_SAMPLE_THRESHOLD,
        )

    def _join(
        self,
        df: DataFrame,
        on: list[str],
        how: str,
        value_cols: dict,
        salting: Salting | None,
    ) -> DataFrame:
        aliases = [
            *zip(on, self.keys),
            *(value_cols.items() if how in ("left", "inner") else ()),
        ]
        table = self.table.selectExpr(
            *[f"`{name}` AS `{alias}`" for alias, name in aliases]
        )
        if salting is None:
            return df.join(F.broadcast(table), on, how)
        # Salt on the id columns, plus the source partition id to spread even exact duplicates.
        id_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
        salted = salting.scatter(df, on, F.xxhash64(F.spark_partition_id(), *id_cols))
        joined = salted.join(salting.copy(table, on), on + salting.columns, how)
        return joined.drop(*salting.columns)
