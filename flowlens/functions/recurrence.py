"""A bounded Fibonacci-style recurrence evaluated per row.

The step is ``(x, y) -> (y, x + y)``.  Starting from a seed pair it is applied
at least once and repeated while both values stay below ``bound``, for at most
``max_steps`` steps.  The loop is an ``aggregate`` fold over
``sequence(1, max_steps)``: it runs inside the JVM, needs no shuffle and no
state, and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BOUND = 100
DEFAULT_MAX_STEPS = 50


def iterate_until(a: Column, b: Column, bound: int = DEFAULT_BOUND,
                  max_steps: int = DEFAULT_MAX_STEPS) -> Column:
    """``struct<finished, x, y, steps>`` for seed ``(a, b)``.

    ``finished`` is true when a step ends with ``x >= bound`` or
    ``y >= bound`` within ``max_steps`` steps; otherwise ``x``, ``y`` and
    ``steps`` are null.  A null seed gives a null result.  A pair with both
    values negative can never reach the bound, so the fold stops touching it
    (which also keeps the values from overflowing).
    """
    start = F.struct(
        a.cast("bigint").alias("x"), b.cast("bigint").alias("y"),
        F.lit(0).alias("steps"), F.lit(False).alias("done"),
    )

    def step(s: Column, _i: Column) -> Column:
        frozen = s["done"] | ((s["x"] < 0) & (s["y"] < 0))
        nx = s["y"]
        ny = s["x"] + s["y"]
        moved = F.struct(
            nx.alias("x"), ny.alias("y"), (s["steps"] + 1).alias("steps"),
            ((nx >= bound) | (ny >= bound)).alias("done"),
        )
        return F.when(frozen, s).otherwise(moved)

    final = F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), start, step)
    done = final["done"]
    result = F.struct(
        done.alias("finished"),
        F.when(done, final["x"]).alias("x"),
        F.when(done, final["y"]).alias("y"),
        F.when(done, final["steps"]).alias("steps"),
    )
    return F.when(a.isNotNull() & b.isNotNull(), result).otherwise(
        F.struct(F.lit(None).cast("boolean").alias("finished"), F.lit(None).cast("bigint").alias("x"),
                 F.lit(None).cast("bigint").alias("y"), F.lit(None).cast("int").alias("steps"))
    )


def widening_step(a: Column, b: Column, bound: int = DEFAULT_BOUND) -> Column:
    """The single widening step ``(a, b) -> (b, a + b, a + 1)`` with its routing tag.

    ``tag`` is ``iterate`` while both new values are below ``bound``, else
    ``output``.
    """
    x = b.cast("bigint")
    y = a.cast("bigint") + b.cast("bigint")
    return F.struct(
        x.alias("x"), y.alias("y"), (a.cast("bigint") + 1).alias("steps"),
        F.when((x < bound) & (y < bound), F.lit("iterate")).otherwise(F.lit("output")).alias("tag"),
    )
