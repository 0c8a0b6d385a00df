"""Array expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, preventing the optimiser from inlining them into every filter or lambda that uses them."""
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def record(**fields: Column) -> Column:
    """Build a struct that sorts by its fields in the order given."""
    return struct(*[field.alias(name) for name, field in fields.items()])


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def lagged(values: Column, by: Column | int = 1, fill: int = 0) -> Column:
    """Shift a numeric array ``by`` positions to the right, padding with ``fill`` and preserving its length."""
    return F.slice(concat(array_repeat(lit(fill), by), values), 1, size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(log n) passes by doubling the stride."""

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(
            steps,
            initial,
            lambda acc, step: zip_with(
                acc, lagged(acc, (2**step).cast("int")), combine
            ),
        )

    return bind(values, scan)
