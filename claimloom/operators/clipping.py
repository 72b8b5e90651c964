"""Robust specialty baselines via iterative sigma clipping: remove amounts above the threshold until none remain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from claimloom.functions.moments import Moments, approx_mean_and_stddev
from claimloom.functions.money import (
    cents_to_dollars,
    is_extreme_amount,
    to_cents_double,
)
from claimloom.operators.fraud_rules import REPORT_RULE_SET, AmountRule
from claimloom.operators.joins import null_safe_join, union_all
from claimloom.sources.scratch import ScratchSpace, stage

_COUNT_COLUMNS = ("rounds", "removed_claims")


def compute_clipped_baselines(
    member_claims: DataFrame,
    rule: AmountRule = REPORT_RULE_SET.amounts,
    reach_dollars: float = 2_500,
) -> DataFrame:
    """Compute each specialty's sigma-clipped baseline over positive amounts, and the number of clipping rounds.

    Claims are scanned once to build a histogram by specialty and amount. Clipping always removes the largest amounts,
    so one Spark pass can run many rounds: it iterates in descending order over amounts within `reach_dollars` of the
    current cap (at most one bin per cent) and subtracts them from exact sums. Passes repeat until convergence.

    Amounts too large for exact sums are clipped first, using the same rule in floating point.
    """
    eligible_claims = member_claims.filter(
        "billed_amount > 0 AND provider_specialty IS NOT NULL"
    )
    counts = eligible_claims.groupBy(
        *rule.keys, to_cents_double("billed_amount").alias("cents")
    ).count()
    with ScratchSpace(member_claims.sparkSession) as scratch:
        histogram, metrics = scratch.stage_and_measure(
            counts, absurd=count_if(is_extreme_amount("cents"))
        )
        if not metrics["absurd"]:
            return stage(_clip_exactly(histogram, rule, reach_dollars, scratch))

        approx = _clip_extreme_amounts(histogram, rule, scratch)
        bounds = approx.filter(~is_extreme_amount("top")).select(
            *rule.keys, "top", struct(*_COUNT_COLUMNS).alias("earlier")
        )
        remaining = (
            null_safe_join(histogram, bounds, rule.keys)
            .filter("cents <= top")
            .select(histogram.columns)
        )
        exact = _clip_exactly(remaining, rule, reach_dollars, scratch)
        totals = {name: col(name) + col("earlier")[name] for name in _COUNT_COLUMNS}
        baselines = [
            null_safe_join(exact, bounds, rule.keys).withColumns(totals),
            approx.filter(is_extreme_amount("top")),
        ]
        return stage(union_all(df.select(exact.columns) for df in baselines))


def _clip_extreme_amounts(
    histogram: DataFrame, rule: AmountRule, scratch: ScratchSpace
) -> DataFrame:
    """Clip once per pass, in floating point, until each specialty's `top` amount is not extreme or not an outlier."""
    state = histogram.groupBy(*rule.keys).agg(
        F.sum("count").alias("claims"), cents_to_dollars(F.max("cents")).alias("cap")
    )
    state = state.withColumn("rounds", lit(0))
    needs_another_pass = True
    state_columns = state.columns
    mean, stddev = approx_mean_and_stddev(
        col("cents"), col("count"), rule.sample_stddev
    )
    # When all amounts are equal, rounding error must not push the threshold below the minimum.
    threshold = greatest(mean + rule.sigmas * stddev, cents_to_dollars(F.min("cents")))
    while needs_another_pass:
        next_state = (
            null_safe_join(histogram, state.select(state_columns), rule.keys)
            .filter(cents_to_dollars("cents") <= col("cap"))
            .groupBy(state_columns)
            .agg(
                F.max("cents").alias("top"),
                F.sum("count").alias("kept_claims"),
                mean.alias("specialty_avg"),
                stddev.alias("specialty_stddev"),
                threshold.alias("threshold_3sigma"),
            )
            .withColumn(
                "clips",
                is_extreme_amount("top")
                & (cents_to_dollars("top") > col("threshold_3sigma")),
            )
            .withColumns(
                {
                    "cap": expr("IF(clips, threshold_3sigma, cap)"),
                    "rounds": expr("rounds + int(clips)"),
                }
            )
        )
        state, metrics = scratch.stage_and_measure(
            next_state, clipping=count_if("clips")
        )
        needs_another_pass = metrics["clipping"] > 0
    return state.withColumn("removed_claims", col("claims") - col("kept_claims"))


def _clip_exactly(
    histogram: DataFrame, rule: AmountRule, reach_dollars: float, scratch: ScratchSpace
) -> DataFrame:
    histogram = histogram.withColumn("cents", col("cents").try_cast("long"))
    initial_cap = rule.threshold(_histogram_moments())
    state = histogram.groupBy(*rule.keys).agg(
        F.sum("count").alias("claims"),
        initial_cap.alias("cap"),
        (cents_to_dollars(F.max("cents")) > initial_cap).cast("int").alias("clips"),
    )
    needs_another_pass = True
    while needs_another_pass:
        next_state = _clip_descending(histogram, state, rule, reach_dollars)
        state, metrics = scratch.stage_and_measure(
            next_state, unsettled=count_if(~col("settled"))
        )
        needs_another_pass = metrics["unsettled"] > 0

    clipped_moments = Moments.unpack(col("sums"))
    return state.select(
        *rule.keys,
        col("clips").alias("rounds"),
        clipped_moments.count.alias("kept_claims"),
        (col("claims") - clipped_moments.count).alias("removed_claims"),
        *rule.baseline_columns(clipped_moments),
    )


def _histogram_moments() -> Moments:
    return Moments.aggregate(col("cents"), col("count"))


def _clip_descending(
    histogram: DataFrame, state: DataFrame, rule: AmountRule, reach_dollars: float
) -> DataFrame:
    def clip_bin(acc: Column, amount_bin: Column) -> Column:
        amount = cents_to_dollars(amount_bin["cents"])
        moments = Moments.unpack(acc["sums"])
        needs_new_cap = amount <= acc["cap"]
        cap = when(needs_new_cap, rule.threshold(moments)).otherwise(acc["cap"])
        remaining_sums = moments.without(
            amount_bin["cents"], amount_bin["count"]
        ).pack()
        clipped_state = _build_clip_state(
            remaining_sums, cap, acc["clips"] + needs_new_cap.cast("int")
        )
        converged_state = acc.withField("settled", lit(True))
        return (
            when(acc["settled"], acc)
            .when(amount > cap, clipped_state)
            .otherwise(converged_state)
        )

    in_range = cents_to_dollars("cents") > col("cap") - reach_dollars
    # The largest amount below the range is a zero-count sentinel, used only to test for convergence.
    sentinel = struct(
        F.max(when(~in_range, col("cents"))).alias("cents"), expr("0L AS count")
    )
    bins = sort_array(collect_list(when(in_range, struct("cents", "count"))), asc=False)
    remaining = (
        null_safe_join(histogram, state, rule.keys)
        .filter(cents_to_dollars("cents") <= col("cap"))
        .groupBy(*rule.keys, "claims", "cap", "clips")
        .agg(
            _histogram_moments().pack().alias("sums"),
            array_append(bins, sentinel).alias("entries"),
        )
    )
    initial = _build_clip_state(col("sums"), col("cap"), col("clips"))
    return remaining.withColumn("walk", aggregate("entries", initial, clip_bin)).select(
        *rule.keys, "claims", "walk.*"
    )


def _build_clip_state(sums: Column, cap: Column, rounds: Column) -> Column:
    return struct(
        sums.alias("sums"),
        cap.alias("cap"),
        rounds.alias("clips"),
        lit(False).alias("settled"),
    )
