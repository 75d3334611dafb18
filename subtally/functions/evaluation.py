"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator as an optimization barrier. Catalyst inlines a plain
    column's expression into every downstream filter on it, but cannot inline a generator.
    """
    return explode(array(value))


def bind_values(func: Callable[..., Column], *values: Column) -> Column:
    """Apply `func` to `values`, evaluating each once no matter how often it is referenced. Unlike
    a generator, the result can be nested anywhere in an expression."""
    fields = {f"value_{i}": value for i, value in enumerate(values)}
    struct_array = array(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    return transform(
        struct_array, lambda struct: func(*(struct[name] for name in fields))
    )[0]
