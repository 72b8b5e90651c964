"""Forecast monthly payments per plan and state using a least-squares linear trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lit,
    months_between,
    sequence,
)

from claimloom.functions import money


def forecast_paid(
    monthly_cost: DataFrame, first_month: date, history: int = 24, horizon: int = 12
) -> DataFrame:
    """Fit a linear trend to `history` months starting at `first_month` and forecast `horizon` months, floored at 0.

    Missing months are treated as 0. They contribute nothing to the two sums that determine the trend, so all series
    are fitted in one exact aggregation, without gap filling.
    """
    if history < 2 or horizon < 1:
        raise ValueError(
            "A forecast needs two months of history and one month to look ahead"
        )
    start = lit(first_month)
    month_index = months_between("claim_month", start).cast("int")
    mean_index = (history - 1) / 2
    index_sum_squares = history * (history**2 - 1) / 12
    twice_cross_product_sum = F.sum(
        (2 * month_index - (history - 1)) * money.to_cents_double("total_paid_amount")
    )

    trends = (
        monthly_cost.filter(
            (col("claim_month") >= start)
            & (col("claim_month") < add_months(start, history))
        )
        .groupBy("plan_id", "member_state")
        .agg(
            (money.total("total_paid_amount") / history).alias("level"),
            (
                money.cents_to_dollars(twice_cross_product_sum)
                / (2 * index_sum_squares)
            ).alias("monthly_slope"),
        )
    )
    prediction = col("level") + col("monthly_slope") * (col("number") - mean_index)
    return trends.withColumn(
        "number", explode(sequence(lit(history), lit(history + horizon - 1)))
    ).select(
        "plan_id",
        "member_state",
        add_months(start, "number").alias("claim_month"),
        "monthly_slope",
        greatest(prediction, lit(0.0)).alias("forecast_paid"),
    )
