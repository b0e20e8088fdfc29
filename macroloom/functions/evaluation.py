"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def let(body: str, **bindings: str) -> Column:
    """Evaluate the SQL expression ``body`` with named ``bindings``, computing each only once.

    A binding may reference earlier ones. Unlike columns, bindings are never copied into a row.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return F.expr(body)


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive expression's result.

    Spark pushes a filter below a projection by inlining the projected expression, but it never
    pushes a filter on a generator's output below the generator.
    """
    return explode(array(column))
