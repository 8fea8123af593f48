"""Window calculations over groups too large for one task, including the whole table.

A regular window sends all rows of a key to one task. Here rows are first range-partitioned by
(keys, order) into slices of roughly equal size, so a skewed key spans many slices. The window runs
on each slice independently, and only aggregates of the preceding slices are carried forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from tierforge.operators.dedup import top_n_per_key
from tierforge.operators.joins import null_safe_join
from tierforge.sources.scratch import materialize

BLOCK_SIZE = 65_536

_SLICE = "_slice"
_POSITION = "_place"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed sort order within each key. Create with :func:`sort_within_keys`."""

    sliced: DataFrame
    keys: Sequence[str]

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far, dropping the internal ones."""
        return self.sliced.drop(_SLICE, _POSITION)

    def with_row_number(self, output_col: str) -> OrderedRows:
        """Add a 1-based row number within each key."""
        if self.keys:
            counted_df = self.with_sum_before(output_col, lit(1)).sliced
            return replace(
                self, sliced=counted_df.withColumn(output_col, col(output_col) + 1)
            )
        # Positions are consecutive within a slice, so the full table needs no second shuffle.
        sizes_df = self.sliced.groupBy(_SLICE).agg(
            count("*").alias("size"), F.min(_POSITION).alias("first_place")
        )
        preceding_count = coalesce(F.sum("size").over(self._earlier_slices()), lit(0))
        offsets_df = sizes_df.select(
            _SLICE, (preceding_count - col("first_place") + 1).alias(_CARRIED)
        )
        return self._with_carried(
            output_col, offsets_df, col(_POSITION) + col(_CARRIED)
        )

    def with_sum_before(self, output_col: str, value: Column) -> OrderedRows:
        """Add the running sum of ``value`` over the key's preceding rows (0 for the first)."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return coalesce(left, lit(0)) + coalesce(right, lit(0))

        return self._with_total_before(output_col, value, F.sum, null_safe_add)

    def with_max_before(self, output_col: str, value: Column) -> OrderedRows:
        """Add the running max of ``value`` over the key's preceding rows (null for the first)."""
        return self._with_total_before(output_col, value, F.max, greatest)

    def with_lookback(
        self, max_lag: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> OrderedRows:
        """Add window columns that look back at most ``max_lag`` rows, such as lags.

        Each slice is padded with the last rows of the ``max_lag`` preceding slices. This is always
        enough, since range partitioning leaves no empty slice between two non-empty ones.
        """
        tails_df = top_n_per_key(
            self.sliced, [_SLICE], [desc(_POSITION)], max_lag, rank="_borrowed"
        )
        target_slices = explode(sequence(col(_SLICE) + 1, col(_SLICE) + max_lag))
        padded_df = self.sliced.unionByName(
            tails_df.withColumn(_SLICE, target_slices), allowMissingColumns=True
        )
        windowed_df = padded_df.withColumns(dict(build_columns(self._within_slice())))
        return replace(
            self, sliced=windowed_df.filter(isnull("_borrowed")).drop("_borrowed")
        )

    def _with_total_before(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        slice_aggs_df = self.sliced.groupBy(_SLICE, *self.keys).agg(
            agg_func(value).alias(_CARRIED)
        )
        carryover_df = slice_aggs_df.withColumn(
            _CARRIED, agg_func(col(_CARRIED)).over(self._earlier_slices())
        ).filter(isnotnull(_CARRIED))
        local_agg = agg_func(value).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with_carried(
            output_col, carryover_df, combine_func(local_agg, col(_CARRIED))
        )

    def _with_carried(
        self, output_col: str, carryover_df: DataFrame, value: Column
    ) -> OrderedRows:
        # Only a slice's first key can start in an earlier one: at most one broadcast row per slice.
        joined_df = null_safe_join(
            self.sliced, broadcast(carryover_df), [_SLICE, *self.keys], "left"
        )
        return replace(
            self, sliced=joined_df.withColumn(output_col, value).drop(_CARRIED)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(_POSITION)

    def _earlier_slices(self) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sort_within_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedRows:
    """Sort ``df`` within ``keys``, or globally if there are none. The order should have no ties.

    The result is materialized because range boundaries are sampled and would change if recomputed.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_exprs = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return OrderedRows(materialize(sorted_df.withColumns(position_exprs)), keys)


def count_blocks(
    df: DataFrame, group_by: Sequence[str], sequence_col: str
) -> DataFrame:
    """Count rows per group and block of the integer ``sequence_col``, for :func:`renumber_rows`."""
    return df.groupBy(*group_by, _block_id(sequence_col).alias(_SLICE)).count()


def renumber_rows(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    output_col: str,
    block_counts_df: DataFrame,
) -> DataFrame:
    """Add a consecutive 1-based row number within each key, ordered by ``sequence_col``.

    ``sequence_col`` is an integer column that may have gaps, such as a line number. Its blocks
    serve as slices, which avoids sampling or materializing the rows. ``block_counts_df`` may be
    grouped by other columns in addition to ``keys``.
    """
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = block_counts_df.groupBy(*keys, _SLICE).agg(
        F.sum("count").alias(_CARRIED)
    )
    offsets_df = sizes_df.withColumn(
        _CARRIED, coalesce(F.sum(_CARRIED).over(preceding_blocks), lit(0))
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, _SLICE).orderBy(sequence_col)
    )
    sliced_df = df.withColumn(_SLICE, _block_id(sequence_col))
    numbered_df = sliced_df.withColumn(output_col, block_row_number).join(
        offsets_df, [*keys, _SLICE]
    )
    return numbered_df.withColumn(output_col, col(output_col) + col(_CARRIED)).select(
        *df.columns, output_col
    )


def _block_id(sequence_col: str) -> Column:
    return call_function("div", col(sequence_col), lit(BLOCK_SIZE))
