"""Helpers for building array expressions that run in time linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the accumulator after each step of a fold.

    Every step copies the results so far, so only use this on short arrays.
    """
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, merge(element_at(acc, -1), x)),
    )


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running totals (inclusive prefix scan) of an integer array of any length.

    ``merge`` must be associative, with identity 0.
    """

    def split_into_blocks(array: Column) -> Column:
        def get_block(start: Column) -> Column:
            count = least(size(array) - start, lit(_SCAN_BLOCK))
            return transform(array_repeat(lit(0), count), lambda _, i: array[start + i])

        return transform(sequence(lit(0), size(array), lit(_SCAN_BLOCK)), get_block)

    def compute_totals(blocks: Column) -> Column:
        def scan_blocks(prefixes: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, prefixes[i], merge), 2, _SCAN_BLOCK
                ),
            )

        block_totals = transform(blocks, lambda block: aggregate(block, lit(0), merge))
        return flatten(let(scan(block_totals, lit(0), merge), scan_blocks))

    return let(let(values, split_into_blocks), compute_totals)
