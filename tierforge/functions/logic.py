"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def is_true(condition: Column | str) -> Column:
    """Coalesce a null ``condition`` to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return when(any_of(conditions.values()), concat_ws(",", *names))
