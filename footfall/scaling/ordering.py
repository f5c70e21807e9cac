"""Ordered windows over groups of any size.

`Window.partitionBy(key).orderBy(...)` sorts each key's rows in one task, which fails when a proxy
or the home page accounts for a third of the log. This module samples a few rows by hash as range
boundaries (*cuts*) over (key, order columns). The boundaries split a large group into consecutive
ranges (*slices*) and leave nearly all small groups intact. Windows run per slice, and values that
cross a boundary are propagated separately, so results equal those of the plain window.

Boundaries follow the data distribution. A burst within one second or a run of duplicates is split
like any other range, which fixed time buckets could not do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    lead,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from footfall.scaling.hot_keys import get_shuffle_partitions

SLICE = "_slice"
IS_CUT = "_is_cut"
LENT = "_lent"
ROWS_PER_SLICE = 50_000
MAX_CUTS = 65_535
MAX_CUT_BYTES = 16 * 1024**2
_CUTS_PER_TASK = 32
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


@dataclass(frozen=True)
class RangeSlices:
    """A range partitioning of each key's rows into slices, in ascending `order`.

    Each slice has about `ROWS_PER_SLICE` rows. If that would take too many boundaries, slices are
    larger but remain a small fraction of one task's rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...]
    cut_type: str

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangeSlices:
        """Sample the range boundaries in one pass over the key and order columns.

        These columns must be non-null and together identify a row. However large the table, there
        are at most `MAX_CUTS` boundaries, downsampled to about `MAX_CUT_BYTES` if they are long.
        """
        positions_df = rows.select(struct(*keys, *order).alias("position"))
        position = col("position")
        position_hash = xxhash64("position")
        boundary_type = positions_df.schema["position"].dataType.simpleString()
        # Boundaries become JSON literals, so only positions that survive a round trip qualify.
        round_trip = from_json(
            to_json(position, _EXACT_JSON), boundary_type, _EXACT_JSON
        )
        max_boundaries = min(
            MAX_CUTS, _CUTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        )
        sample_df = (
            positions_df.filter(
                (pmod(position_hash, ROWS_PER_SLICE) == 0) & (round_trip == position)
            )
            .groupBy(pmod(xxhash64(position_hash), max_boundaries))
            .agg(min_by(position, position_hash).alias("cut"))
        )
        sorted_boundaries = sort_array(collect_list("cut"))
        serialized = transform(sorted_boundaries, lambda x: to_json(x, _EXACT_JSON))
        stride = ceil(F.sum(octet_length(to_json("cut", _EXACT_JSON))) / MAX_CUT_BYTES)
        (boundaries,) = sample_df.agg(
            F.filter(serialized, lambda _, i: i % stride == 0)
        ).first()
        return cls(tuple(keys), tuple(order), tuple(boundaries), boundary_type)

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE`, the number of boundaries at or before each row, found by binary search."""
        if SLICE in rows.columns:
            return rows
        position, node = col("_position"), col(SLICE)
        rows = rows.withColumns(
            {"_position": struct(*self.keys, *self.order), SLICE: lit(0)}
        )
        # One projection per level of the search tree keeps the search in generated code.
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self._literal(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            branch = when(get(pivots, node) <= position, 1).otherwise(0)
            rows = rows.withColumn(SLICE, 2 * node + branch)
        # The explode stops predicate pushdown from inlining the search into later filters.
        return rows.withColumn(SLICE, explode(array(node))).drop("_position")

    def is_divided(self) -> Column:
        """Return whether an assigned row's key may span multiple slices."""
        return self._owns_cut(col(SLICE) - 1) | self._owns_cut(col(SLICE))

    def overlapping(self, rows: DataFrame) -> DataFrame:
        """Assign slices and duplicate each boundary row into the preceding slice.

        A boundary row, flagged `IS_CUT`, thus occurs twice. Its `LENT` copy ends one slice, where
        it can access the previous row. The other starts the next, where it can access the next row.
        """
        is_boundary = self._cut(col(SLICE) - 1).eqNullSafe(
            struct(*self.keys, *self.order)
        )
        copy_flags = when(col(IS_CUT), lit([False, True])).otherwise(lit([False]))
        return (
            self.assign(rows)
            .withColumn(IS_CUT, is_boundary)
            .withColumn(LENT, explode(copy_flags))
            .withColumn(SLICE, col(SLICE) - col(LENT).cast("int"))
        )

    def with_next(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `next_<column>`: the value in the key's next row, or null for its last row."""
        return (
            self.overlapping(rows)
            .withColumns(
                {f"next_{name}": lead(name).over(self.window) for name in columns}
            )
            .filter(~col(LENT))
            .drop(IS_CUT, LENT)
        )

    def with_running_sum(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the inclusive running sum `<name>` and the per-key total `<name>_overall`."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return coalesce(left + right, left, right)

        return self._accumulate(rows, F.sum, null_safe_add, values)

    def with_running_max(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the inclusive running maximum `<name>` and the per-key maximum `<name>_overall`."""
        return self._accumulate(rows, F.max, greatest, values)

    def _accumulate(
        self,
        rows: DataFrame,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        values: dict[str, Column],
    ) -> DataFrame:
        sliced_df = self.assign(rows)
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        per_slice_df = sliced_df.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
            | {
                f"{name}_overall": aggregate(value).over(full_window)
                for name, value in values.items()
            }
        )
        if not self.cuts:
            return per_slice_df

        # A boundary only splits its own key, so there are at most two subtotal rows per boundary.
        subtotals_df = (
            sliced_df.filter(self.is_divided())
            .groupBy(*self.keys, SLICE)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        prior_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cross_slice_df = subtotals_df.select(
            *self.keys,
            SLICE,
            struct(*(aggregate(n).over(prior_slices).alias(n) for n in values)).alias(
                "_earlier"
            ),
            struct(*(aggregate(n).over(all_slices).alias(n) for n in values)).alias(
                "_every"
            ),
        )
        return (
            per_slice_df.join(broadcast(cross_slice_df), [*self.keys, SLICE], "left")
            .withColumns(
                {n: combine(col(n), col("_earlier")[n]) for n in values}
                | {
                    f"{n}_overall": coalesce(col("_every")[n], f"{n}_overall")
                    for n in values
                }
            )
            .drop("_earlier", "_every")
        )

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"), f"array<{self.cut_type}>", _EXACT_JSON
        )

    def _cut(self, index: Column) -> Column:
        return get(self._literal(self.cuts), index)

    def _owns_cut(self, index: Column) -> Column:
        boundary = self._cut(index)
        return reduce(
            and_, (boundary[key] == col(key) for key in self.keys), boundary.isNotNull()
        )
