"""Helpers for caching large or expensive expressions, limiting their depth and avoiding re-evaluation."""

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept a column name, caching the expression built for that name.

    Building each expression node requires JVM calls, which a stream would repeat for every micro-batch.
    """

    @cache
    def build_cached(name: str, *args, **kwargs) -> Column:
        return build(F.col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        return (build_cached if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark eliminates some common subexpressions, but not inside lambdas, conditions or their branches.
    """
    return F.transform(F.array(value), body)[0]


def drop_row_if_empty(items: Column) -> Column:
    """Return the array column, dropping rows where it is empty.

    Spark would push a regular filter below the projection and compute the array twice.
    """
    return F.explode(F.filter(F.array(items), lambda array: F.size(array) > 0))


def any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, which stays shallow even with thousands of them."""
    if len(conditions) > 1:
        return any_of(conditions[::2]) | any_of(conditions[1::2])
    return conditions[0] if conditions else F.lit(False)


def map_values(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the column's value in ``mapping``, returning null if it is missing."""
    keys, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), column)
