"""Window measures that can be computed in chunks. See :mod:`boxledger.operators.series`."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    lag,
    lead,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from boxledger.functions.numbers import coalesce_zero


class WindowMeasure(ABC):
    """A window function over an ordered series, with logic to merge results across chunks."""

    @abstractmethod
    def inside(self, window: WindowSpec, order_cols: Sequence[str]) -> Column:
        """Compute the measure within one ``window`` partition, either a full series or a chunk."""

    @abstractmethod
    def summary(self, local_result: Column, position_col: str) -> Column:
        """Aggregate a chunk into the state that the other chunks need."""

    @abstractmethod
    def carry(self, summary: Column, key_col: str, chunk_col: str) -> Column:
        """Compute a chunk's carry-over from the summaries of other chunks with the same key."""

    def merge(self, local_result: Column, carry_over: Column) -> Column:
        """Combine the chunk-local result and carry-over into the measure over the full series."""
        return coalesce(local_result, carry_over)


class PreviousRow(WindowMeasure):
    """A struct of the previous row's ``columns``; null on the first row."""

    def __init__(self, *columns: str):
        self.columns = columns

    def inside(self, window, order_cols):
        return lag(struct(*self.columns)).over(window.orderBy(*order_cols))

    def summary(self, local_result, position_col):
        return struct(
            *(max_by(name, position_col).alias(name) for name in self.columns)
        )

    def carry(self, summary, key_col, chunk_col):
        return lag(summary).over(_chunk_window(key_col, chunk_col))


class NextRow(WindowMeasure):
    """A struct of the next row's ``columns``; null on the last row."""

    def __init__(self, *columns: str):
        self.columns = columns

    def inside(self, window, order_cols):
        return lead(struct(*self.columns)).over(window.orderBy(*order_cols))

    def summary(self, local_result, position_col):
        return struct(
            *(min_by(name, position_col).alias(name) for name in self.columns)
        )

    def carry(self, summary, key_col, chunk_col):
        return lead(summary).over(_chunk_window(key_col, chunk_col))


class RowNumber(WindowMeasure):
    """The 1-based row number within the series, as a long."""

    def inside(self, window, order_cols):
        return row_number().over(window.orderBy(*order_cols)).cast("long")

    def summary(self, local_result, position_col):
        return count("*")

    def carry(self, summary, key_col, chunk_col):
        return F.sum(summary).over(_preceding_chunks_window(key_col, chunk_col))

    def merge(self, local_result, carry_over):
        return local_result + coalesce_zero(carry_over)


class _RunningAggregate(WindowMeasure):
    """A cumulative aggregate of ``value``. Rows that tie on ``by`` get the same result.

    ``by`` must be a prefix of the series' ordering columns.
    """

    def __init__(self, value: Column | str, by: Sequence[str]):
        self.value = value
        self.by = by

    @abstractmethod
    def aggregate(self, value: Column | str) -> Column:
        """Apply the aggregate function to ``value``."""

    @abstractmethod
    def combine(self, left: Column, right: Column) -> Column:
        """Combine two partial results, either of which may be null."""

    def inside(self, window, order_cols):
        return self.aggregate(self.value).over(window.orderBy(*self.by))

    def summary(self, local_result, position_col):
        boundary = struct(struct(*self.by).alias("by"), local_result.alias("value"))
        return struct(
            min_by(boundary, position_col).alias("first"),
            max_by(boundary, position_col).alias("last"),
        )

    def carry(self, summary, key_col, chunk_col):
        first, last = summary["first"], summary["last"]
        # Ties with a chunk's last row can extend into the following chunks.
        same_start_window = Window.partitionBy(key_col, first["by"]).orderBy(
            desc(chunk_col)
        )
        remaining_ties_agg = self.aggregate(first["value"]).over(same_start_window)
        tie_spans_chunks = (
            lead(first["by"]).over(_chunk_window(key_col, chunk_col)) == last["by"]
        )
        return struct(
            self.aggregate(last["value"])
            .over(_preceding_chunks_window(key_col, chunk_col))
            .alias("before"),
            last["by"].alias("last"),
            when(
                tie_spans_chunks,
                lead(remaining_ties_agg).over(_chunk_window(key_col, chunk_col)),
            ).alias("after"),
        )

    def merge(self, local_result, carry_over):
        following_ties_agg = when(
            struct(*self.by) == carry_over["last"], carry_over["after"]
        )
        return self.combine(
            self.combine(carry_over["before"], local_result), following_ties_agg
        )


class RunningSum(_RunningAggregate):
    """A cumulative sum. Rows that tie on ``by`` get the same result."""

    def aggregate(self, value):
        return F.sum(value)

    def combine(self, left, right):
        return coalesce(left + right, left, right)


class RunningMin(_RunningAggregate):
    """A cumulative minimum. Rows that tie on ``by`` get the same result."""

    def aggregate(self, value):
        return F.min(value)

    def combine(self, left, right):
        return least(left, right)


def _chunk_window(key_col: str, chunk_col: str) -> WindowSpec:
    return Window.partitionBy(key_col).orderBy(chunk_col)


def _preceding_chunks_window(key_col: str, chunk_col: str) -> WindowSpec:
    return _chunk_window(key_col, chunk_col).rowsBetween(Window.unboundedPreceding, -1)
