"""Window functions for groups that are too large for one task.

``Window.partitionBy(group)`` sends a whole group to one task. Here rows are first range-partitioned
by group and order into evenly sized blocks, and the window runs within each block. Only one group
can span each block boundary, so a block needs just one row from an adjacent block. There are no
more blocks than shuffle partitions, which limits the boundary rows that are windowed and broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup_join
from flightmart.runtime import checkpoint

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockWindow:
    """A window over each ``group``, ascending by an ``order`` that is unique within the group.

    Call :meth:`cut` first and pass its output, optionally filtered, to the other methods. Null is
    treated as a regular group key. If ``group`` is empty, the window spans the whole table.
    """

    group: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row to a block by range partitioning.

        Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
        """
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return checkpoint(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))

    def with_previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add the previous row's ``columns`` as struct ``name``; null in a group's first row."""
        return self._with_neighbour(df, name, F.struct(*columns), step=-1)

    def with_next(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add the next row's ``columns`` as struct ``name``; null in a group's last row."""
        return self._with_neighbour(df, name, F.struct(*columns), step=1)

    def with_running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add an inclusive running sum per group for each of the non-null ``values``."""
        sums = (F.sum(value).alias(name) for name, value in values.items())
        block_sums = df.groupBy(*self._block_key).agg(*sums)
        last_sums = self._one_per_block(
            block_sums, F.max(F.struct(*self.group, *values))
        )
        window = Window.partitionBy(*self.group).orderBy(BLOCK_COLUMN)
        offsets = F.struct(*(F.sum(name).over(window).alias(name) for name in values))
        local = {
            name: F.sum(value).over(self._inside_block())
            for name, value in values.items()
        }
        joined = self._carry(
            df.withColumns(local), last_sums.withColumn("_carry", offsets), step=1
        )
        running_sums = {
            name: F.expr(f"{name} + coalesce(_carry.{name}, 0)") for name in values
        }
        return joined.withColumns(running_sums).drop("_carry")

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        agg_func = F.max if step < 0 else F.min
        sort_struct = F.struct(*self.group, *self.order, value.alias("_carry"))
        boundaries = self._one_per_block(df, agg_func(sort_struct))
        local = df.withColumn(name, F.lead(value, step).over(self._inside_block()))
        joined = self._carry(local, boundaries, -step)
        return joined.withColumn(name, F.coalesce(name, "_carry")).drop("_carry")

    @staticmethod
    def _one_per_block(df: DataFrame, row_agg: Column) -> DataFrame:
        return (
            df.groupBy(BLOCK_COLUMN)
            .agg(row_agg.alias("_row"))
            .select(BLOCK_COLUMN, "_row.*")
        )

    def _carry(self, df: DataFrame, boundaries: DataFrame, step: int) -> DataFrame:
        """Join each block's ``_carry`` to the same group in the next or previous block."""
        target = (
            F.lead(BLOCK_COLUMN, step)
            .over(Window.orderBy(BLOCK_COLUMN))
            .alias(BLOCK_COLUMN)
        )
        carry_lookup = F.broadcast(boundaries.select(*self.group, target, "_carry"))
        return lookup_join(df, carry_lookup, self._block_key, match_nulls=True)

    @property
    def _block_key(self) -> list[str]:
        return [*self.group, BLOCK_COLUMN]

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_key).orderBy(*self.order)
