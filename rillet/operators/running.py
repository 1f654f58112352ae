"""Running sums in a total order, without moving every row into one task.

A running total over a whole table is a window ``ORDER BY`` with no ``PARTITION BY``; Spark would
gather all rows into a single partition for it. Here the order is cut into fixed steps: seconds of
a timestamp, or blocks of a number.

1. a window partitioned by step gives the running sum inside the step;
2. the totals of the steps are added up in two levels: over spans of steps, and inside each span;
3. what came before a step is joined back and added.

A step with very many rows, such as one hot timestamp, is split further by the next order columns.
With ``partition_by`` sums are kept per key, e.g. per player, and only keys with very many rows are
cut into steps. Tables of any size take the same path. The rows are read several times, so they are
stored first (see :mod:`rillet.storage`), which runs what made them once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from rillet.storage import store

# Rows of one key or step that a single task may sort. More are split, so split keys and steps
# number at most a ten-millionth of the rows: the tables naming them are small enough to broadcast.
HOT_ROWS = 10_000_000
# A step is a second of microseconds, or this many numbers.
SECOND = 1_000_000
NUMBERS = 1 << 20
# Steps whose totals are added up in one task (about an hour of seconds).
SPAN = 4096
# Inside a split step, the third order column is cut into blocks of this many.
TIE_BLOCK = 1 << 20

GROUP_COLUMNS = ("_step", "_at", "_tie", "_block")


def _is_time(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampType | TimestampNTZType)


def _number(rows: DataFrame, column: str) -> Column:
    """The column as a whole number in the same order (timestamps as microseconds)."""
    value = F.col(column)
    return F.unix_micros(value.cast("timestamp")) if _is_time(rows, column) else value.cast("bigint")


def _found(groups: DataFrame) -> DataFrame | None:
    """The groups with too many rows, counted once; None if there are none.

    They number at most one in ``hot_rows`` of all rows, so they fit the driver and a broadcast.
    """
    rows = groups.collect()
    return F.broadcast(groups.sparkSession.createDataFrame(rows, groups.schema)) if rows else None


def with_steps(
    rows: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Add :data:`GROUP_COLUMNS`, which compare like ``order_by``, and ``_split``.

    Rows of a key that is not split (``_split`` is false) are all in group 0. In a step with more
    than ``hot_rows`` rows, ``_at``, ``_tie`` and ``_block`` are the leading order value, the
    second one and a block of the third; elsewhere they are 0.
    """
    keys, zero = list(partition_by), F.lit(0).cast("bigint")
    lead, *ties = [_number(rows, c) for c in order_by[:3]] + [zero] * (3 - len(order_by[:3]))
    step = F.floor(lead / (SECOND if _is_time(rows, order_by[0]) else NUMBERS))
    many = F.count(F.lit(1)) > hot_rows
    hot_keys = _found(rows.groupBy(*keys).agg(many.alias("_split")).where("_split")) if keys else None
    if keys and hot_keys is None:
        return rows.withColumns({"_split": F.lit(False), **{name: zero for name in GROUP_COLUMNS}})
    if keys:
        rows = rows.join(hot_keys, keys, "left").withColumn("_split", F.col("_split").isNotNull())
    else:
        rows = rows.withColumn("_split", F.lit(True))
    rows = rows.withColumn("_step", F.when(F.col("_split"), step).otherwise(zero))
    full = _found(rows.where("_split").groupBy(*keys, "_step").agg(many.alias("_full")).where("_full"))
    if full is None:
        return rows.withColumns({name: zero for name in GROUP_COLUMNS[1:]})
    rows = rows.join(full, [*keys, "_step"], "left")
    if_full = lambda value: F.when(F.col("_full"), value.cast("bigint")).otherwise(zero)
    return rows.withColumns(
        {"_at": if_full(lead), "_tie": if_full(ties[0]), "_block": if_full(F.floor(ties[1] / TIE_BLOCK))}
    ).drop("_full")


def running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    hot_rows: int = HOT_ROWS,
    keep: bool = True,
) -> DataFrame:
    """Add one column per entry of ``values``: its sum over all earlier rows and this one.

    Rows are ordered by ``order_by`` (which must be unique within each ``partition_by`` key) and
    summed per key. All columns of ``df`` are kept.
    """
    return running_aggregates(df, order_by, values, "sum", True, partition_by, hot_rows, keep)


def running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    how: str = "sum",
    include_current: bool = True,
    partition_by: Sequence[str] = (),
    hot_rows: int = HOT_ROWS,
    keep: bool = True,
) -> DataFrame:
    """Running ``sum`` or ``max`` of each of ``values`` in ``order_by`` order, per key.

    With ``include_current=False`` a row sees only the rows before it (a max over nothing is
    NULL, a sum over nothing 0). Keys and steps with more than ``hot_rows`` rows are split.

    The rows are stored first, as they are read several times; ``keep`` is false for a ``df`` that is
    stored or cached already.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    combine = (lambda a, b: a + b) if how == "sum" else F.greatest
    filled = (lambda c: F.coalesce(c, F.lit(0))) if how == "sum" else (lambda c: c)
    keys, group = list(partition_by), [*partition_by, *GROUP_COLUMNS]
    deltas = {f"_delta_{name}": col for name, col in values.items()}
    staged = df.withColumns(deltas)
    staged = with_steps(store(staged, "running") if keep else staged, order_by, keys, hot_rows)

    upto = Window.partitionBy(*group).orderBy(*order_by)
    upto = upto.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    local = staged.withColumns({name: agg(f"_delta_{name}").over(upto) for name in values})

    totals = staged.where("_split").groupBy(*group).agg(*[agg(f"_delta_{n}").alias(f"_total_{n}") for n in values])
    totals = totals.withColumn("_span", F.floor(F.col("_step") / SPAN))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    spans = totals.groupBy(*keys, "_span").agg(*[agg(f"_total_{n}").alias(f"_total_{n}") for n in values])
    spans = spans.select(
        *keys, "_span", *[agg(f"_total_{n}").over(earlier(*keys).orderBy("_span")).alias(f"_spans_{n}") for n in values]
    )
    in_span = earlier(*keys, "_span").orderBy(*GROUP_COLUMNS)
    before = totals.withColumns({f"_steps_{n}": agg(f"_total_{n}").over(in_span) for n in values})
    before = before.join(spans, [*keys, "_span"]).select(
        *group,
        *[combine(filled(F.col(f"_spans_{n}")), filled(F.col(f"_steps_{n}"))).alias(f"_before_{n}") for n in values],
    )
    added = {n: combine(filled(F.col(n)), filled(F.col(f"_before_{n}"))) for n in values}
    return local.join(before, group, "left").withColumns(added).drop(
        *deltas, *[f"_before_{n}" for n in values], *GROUP_COLUMNS, "_split"
    )
