"""Compute ranks, running totals and lag/lead values without sorting a whole table or a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    monotonically_increasing_id,
    shiftright,
    unix_seconds,
    when,
    zeroifnull,
)

from claimloom.functions.columns import ColumnOrName
from claimloom.functions.money import to_cents_double
from claimloom.operators.joins import null_safe_join
from claimloom.sources.scratch import stage

TOP_ROWS_IN_ONE_TASK = 10_000

_ROW_INDEX_BITS = 33
_BUCKET_WIDTH = 65_536
_SECONDS_PER_BUCKET = 3_600


def with_running_totals(
    histogram: DataFrame,
    value_col: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add `<measure>_before` (exclusive running total) and `<measure>_overall` (group total) to a histogram.

    The histogram must have one row per `by` group and integer `value_col`, such as an amount in cents. Values
    are split into buckets of width 65,536. One window runs within each bucket and another over the bucket totals.
    """
    direction = desc if descending else asc
    preceding_frame = (Window.unboundedPreceding, -1)
    value_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(direction(value_col))
        .rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*by)
        .orderBy(direction("_band"))
        .rowsBetween(*preceding_frame)
    )

    bucketed = histogram.withColumn("_band", floor(col(value_col) / _BUCKET_WIDTH))
    bucket_totals = bucketed.groupBy(*by, "_band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = bucket_totals.select(
        *by,
        "_band",
        *(
            zeroifnull(F.sum(name).over(bucket_window)).alias(f"{name}_before")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_overall")
            for name in measures
        ),
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(name).over(value_window))
        for name in measures
    }
    return (
        null_safe_join(bucketed, offsets, [*by, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )


def rank_by_amount(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, ranking rows by descending amount rounded to cents. Ties are handled as in SQL `RANK`.

    `df` is read more than once, so pass a stored or staged table.
    """
    df = df.withColumn("_cents", to_cents_double(amount_col))
    histogram = with_running_totals(
        df.groupBy("_cents").count(), "_cents", ["count"], descending=True
    )
    ranks = histogram.select("_cents", (col("count_before") + 1).alias(rank_col))
    return null_safe_join(df, ranks, ["_cents"]).drop("_cents")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    stage_fn: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Add a global, one-based row number as the first column. Each range partition is sorted in its own task.

    The sorted rows are materialized by `stage_fn` so that task retries cannot change the numbering.
    """
    indexed = stage_fn(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", shiftright("_place", _ROW_INDEX_BITS))
    offsets = with_running_totals(
        indexed.groupBy("_range").agg(count("*").alias("_rows")), "_range", ["_rows"]
    )
    row_number = col("_rows_before") + col("_place") % (1 << _ROW_INDEX_BITS) + 1
    return null_safe_join(indexed, stage_fn(offsets), ["_range"]).select(
        row_number.alias(output_col), *df.columns
    )


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of `with_row_number`. For small `n`, one task merges each partition's top rows."""
    if n > TOP_ROWS_IN_ONE_TASK:
        return with_row_number(df, order_by, output_col).filter(col(output_col) <= n)
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def with_previous(
    events: DataFrame, key: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `value` from the key's previous event, or null if there is none.

    Requires a non-null `value` and at most one event per key and timestamp.
    """
    return _with_bucketed_lag(events, key, time_col, asc(time_col), value, output_col)


def with_next(
    events: DataFrame, key: str, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `value` from the key's next event, or null if there is none.

    Requires a non-null `value` and at most one event per key and timestamp.
    """
    return _with_bucketed_lag(events, key, time_col, desc(time_col), value, output_col)


def _with_bucketed_lag(
    events: DataFrame,
    key: str,
    time_col: str,
    order_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute `lag` per key in two passes: within each hourly bucket, then over the buckets' first and last events."""
    hour_window = Window.partitionBy(key, "_hour").orderBy(order_by)
    lag_value = lag(value).over(hour_window)
    lead_time = lead(time_col).over(hour_window)
    interior_event_hour = when(
        lag_value.isNotNull() & lead_time.isNotNull(), col("_hour")
    )
    boundary_window = Window.partitionBy(key, "_settled_hour").orderBy(order_by)
    return (
        events.withColumn("_hour", floor(unix_seconds(time_col) / _SECONDS_PER_BUCKET))
        .withColumns({output_col: lag_value, "_settled_hour": interior_event_hour})
        .withColumn(output_col, coalesce(output_col, lag(value).over(boundary_window)))
        .drop("_hour", "_settled_hour")
    )
