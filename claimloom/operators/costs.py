"""Cost and utilization reports for regulators, actuaries and reinsurers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    grouping,
    isnotnull,
    last,
    last_day,
    lit,
    max_by,
    months_between,
    product,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from claimloom.functions import money
from claimloom.functions.columns import ColumnOrName
from claimloom.functions.dates import truncate_to_month, utc_date
from claimloom.operators.enrich import is_denied, is_high_cost
from claimloom.operators.joins import null_safe_join
from claimloom.operators.ordering import with_running_totals
from claimloom.session import repartition_by_input_size
from claimloom.sources.scratch import stage

TOP_PERCENTS = (1, 5, 20, 50)


def quarterly_costs(member_claims: DataFrame) -> DataFrame:
    """Aggregate utilization and cost by quarter, plan and state, with subtotals per plan and per quarter.

    Exact distinct counts at three levels would expand each claim into nine rows. Instead, claims are pre-aggregated
    to one row per member and one per provider in each group. Only an entity's first row is counted at each level,
    which makes the distinct counts additive, so only the group totals need to be rolled up.
    """
    group_keys = ["claim_quarter", "plan_id", "member_state"]
    entity_keys = ["member_id", "provider_id"]
    measures = {
        "claims": count("*"),
        "denied": count_if(is_denied()),
        "billed": money.sum_cents("billed_amount"),
        "paid": money.sum_cents("paid_amount"),
    }
    entity_totals = (
        repartition_by_input_size(
            member_claims.dropna(subset=["service_date"]), *entity_keys
        )
        .withColumn("claim_quarter", trunc("service_date", "quarter"))
        .groupingSets(
            [[*group_keys, key] for key in entity_keys], *group_keys, *entity_keys
        )
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    entity_window = Window.partitionBy("claim_quarter", *entity_keys).orderBy("plan_id")
    is_first_in_quarter = row_number().over(entity_window) == 1
    is_first_in_plan = is_first_in_quarter | ~F.lag("plan_id").over(
        entity_window
    ).eqNullSafe(col("plan_id"))
    first_row_flags = {
        "in_quarter": is_first_in_quarter,
        "in_plan": is_first_in_plan,
        "in_state": lit(True),
    }
    # Each claim appears in both a member row and a provider row; sum only member rows to avoid double counting.
    totals = [
        F.sum(when(isnotnull("member_id"), col(name))).alias(name) for name in measures
    ]
    distinct_counts = [
        count_if(col(flag) & isnotnull(key)).alias(f"{key}_{flag}")
        for key in entity_keys
        for flag in first_row_flags
    ]
    state_totals = (
        entity_totals.withColumns(first_row_flags)
        .groupBy(*group_keys)
        .agg(*totals, *distinct_counts)
    )

    def select_by_level(
        quarter: Column | str, plan: Column | str, state: Column | str
    ) -> Column:
        return (
            when(grouping("plan_id") == 1, quarter)
            .when(grouping("member_state") == 1, plan)
            .otherwise(state)
        )

    members, providers = (
        select_by_level(*(F.sum(f"{key}_{flag}") for flag in first_row_flags))
        for key in entity_keys
    )
    report = state_totals.groupingSets(
        [group_keys[:depth] for depth in (1, 2, 3)], *group_keys
    ).agg(
        select_by_level("quarter", "plan", "state").alias("report_level"),
        F.sum("claims").alias("total_claims"),
        F.sum("denied").alias("denied_claims"),
        members.alias("distinct_members"),
        providers.alias("distinct_providers"),
        money.cents_to_dollars(F.sum("billed")).alias("total_billed_amount"),
        money.cents_to_dollars(F.sum("paid")).alias("total_paid_amount"),
    )
    return report.select(
        "report_level", *(name for name in report.columns if name != "report_level")
    )


def build_lag_triangle(claims: DataFrame) -> DataFrame:
    """Compute incremental and cumulative paid amounts by service month and reporting lag, from cleaned claims."""
    lag = months_between(
        truncate_to_month(utc_date("received_at")), "claim_month"
    ).cast("int")
    month_window = Window.partitionBy("claim_month")
    cumulative_paid = F.sum("paid").over(month_window.orderBy("lag_months"))
    return (
        claims.groupBy("claim_month", lag.alias("lag_months"))
        .agg(
            count("*").alias("claim_count"),
            money.sum_cents("paid_amount").alias("paid"),
        )
        .filter("lag_months >= 0")
        .select(
            "claim_month",
            "lag_months",
            "claim_count",
            money.cents_to_dollars("paid").alias("paid_amount"),
            money.cents_to_dollars(cumulative_paid).alias("cumulative_paid"),
            try_divide(cumulative_paid, F.sum("paid").over(month_window)).alias(
                "completion_ratio"
            ),
        )
    )


def estimate_ibnr_reserve(claims: DataFrame) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve per service month using the chain-ladder method.

    The valuation date is the latest received date. The development factor for each month of lag is estimated from
    older claims at that lag. Lag is measured in months ending on the valuation date's day of the month, so the
    latest development period is always complete.

    Services dated before the earliest received date, such as those with the placeholder date 1970-01-01, get a
    reserve but are excluded from the development factors because their early development was not observed. Claims
    whose service date is null or later than their received date are not assigned to any month.
    """
    daily = claims.groupBy(
        "claim_month", "service_date", utc_date("received_at").alias("arrival")
    )
    daily = stage(daily.agg(money.total("paid_amount").alias("paid")))
    first_received, valuation_date = (
        lit(day).cast("date")
        for day in daily.agg(F.min("arrival"), F.max("arrival")).first()
    )
    cutoff_day = when(valuation_date == last_day(valuation_date), 31).otherwise(
        F.day(valuation_date)
    )

    def age_in_months(day: ColumnOrName) -> Column:
        return months_between(
            truncate_to_month(valuation_date), truncate_to_month(day)
        ).cast("int") - (F.day(day) > cutoff_day).cast("int")

    triangle = (
        daily.filter("service_date <= arrival")
        .groupBy(
            "claim_month",
            age_in_months("service_date").alias("age"),
            (age_in_months("service_date") - age_in_months("arrival")).alias("lag"),
        )
        .agg(money.total("paid").alias("paid"))
    )
    cumulative_paid, prior_cumulative_paid = (
        money.total(F.expr(f"IF(lag {op} age, paid, 0)")) for op in ("<=", "<")
    )
    later_ages_window = Window.orderBy("age").rowsBetween(1, Window.unboundedFollowing)
    development_factors = (
        triangle.filter(col("age") <= age_in_months(first_received))
        .withColumn("age", explode(sequence(lit(0), "age")))
        .groupBy("age")
        .agg(try_divide(cumulative_paid, prior_cumulative_paid).alias("growth"))
        .select(
            "age",
            (product("growth").over(later_ages_window) - 1).alias("share_to_come"),
        )
    )
    return (
        triangle.groupBy("claim_month", "age")
        .agg(money.total("paid").alias("paid"))
        .join(development_factors, "age", "left")
        .groupBy("claim_month")
        .agg(
            money.total("paid").alias("paid_to_date"),
            F.expr("sum(paid * zeroifnull(share_to_come)) AS reserve"),
        )
        .select(
            "claim_month",
            age_in_months("claim_month").alias("age_months"),
            "paid_to_date",
            F.expr(
                "1 + zeroifnull(try_divide(reserve, paid_to_date)) AS growth_to_come"
            ),
            "reserve",
        )
    )


def attribute_cost_to_plans(claims: DataFrame, member_versions: DataFrame) -> DataFrame:
    """Aggregate the monthly cost of cleaned claims by plan as of the service date and by current plan.

    The gold tables attribute all of a member's past claims to their current plan; rows where the two plans differ
    show how much cost is reattributed. A member's first known plan is backfilled to earlier dates.

    This is an as-of join: claims and plans are each aggregated per member and day, unioned, and matched over a window.
    """
    daily_claims = (
        claims.dropna(subset=["service_date"])
        .groupBy("member_id", col("service_date").alias("day"))
        .agg(count("*").alias("claims"), money.sum_cents("paid_amount").alias("paid"))
    )
    enrollments = member_versions.groupBy(
        "member_id", utc_date("valid_from").alias("day")
    ).agg(max_by(struct("plan_id"), "valid_from").alias("enrolment"))
    as_of_window = Window.partitionBy("member_id").orderBy("day")
    unbounded_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_plan = first("enrolment", ignorenulls=True)
    last_plan = last("enrolment", ignorenulls=True)
    plan_columns = {
        "plan_at_service": coalesce(
            last_plan.over(as_of_window), first_plan.over(unbounded_window)
        )["plan_id"],
        "current_plan": last_plan.over(unbounded_window)["plan_id"],
    }
    return (
        daily_claims.unionByName(enrollments, allowMissingColumns=True)
        .withColumns(plan_columns)
        .filter("claims IS NOT NULL")
        .groupBy(truncate_to_month("day").alias("claim_month"), *plan_columns)
        .agg(
            F.sum("claims").alias("total_claims"),
            money.cents_to_dollars(F.sum("paid")).alias("total_paid_amount"),
        )
    )


def member_year_features(claims: DataFrame) -> DataFrame:
    """Build yearly utilization features per member from cleaned claims, with no leakage from later years."""
    # A bitmask of calendar months counts active months without a third distinct aggregation.
    month_bitmask = bit_or(F.expr("shiftleft(1, month(service_date))"))
    prior_year_window = (
        Window.partitionBy("member_id").orderBy("service_year").rangeBetween(-1, -1)
    )
    group_keys = ["member_id", "service_year"]
    return (
        claims.dropna(subset=["service_date"])
        .withColumn("service_year", year("service_date"))
        .transform(_nullify_duplicates_in_group, "provider_id", group_keys)
        .transform(_nullify_duplicates_in_group, "procedure_code", group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("total_claims"),
            count_if(is_denied()).alias("denied_claims"),
            count_if(is_high_cost()).alias("high_cost_claims"),
            bit_count(month_bitmask).cast("long").alias("active_months"),
            count("provider_id").alias("distinct_providers"),
            count("procedure_code").alias("distinct_procedures"),
            money.sum_dollars_or_zero("paid_amount").alias("total_paid"),
            money.sum_dollars_or_zero("billed_amount").alias("total_billed"),
        )
        .withColumn(
            "prior_year_paid", zeroifnull(F.max("total_paid").over(prior_year_window))
        )
    )


def compute_cost_concentration(
    claims: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Compute exact yearly paid totals for the top 1%, 5%, ... of members by cost, from cleaned claims.

    Uses a histogram of yearly totals instead of ranking members. Each percentile has a cutoff total, and includes
    all members above it plus as many members tied at the cutoff as are needed to reach the target count.
    """
    cost_histogram = (
        claims.dropna(subset=["service_date"])
        .groupBy("member_id", year("service_date").alias("service_year"))
        .agg(money.sum_cents("paid_amount").alias("cents"))
        .groupBy("service_year", "cents")
        .agg(count("*").alias("members"), F.sum("cents").alias("paid"))
    )
    members_needed = col("member_count") - col("members_before")
    paid_cents = col("paid_before") + members_needed * col("cents")
    return (
        with_running_totals(
            cost_histogram,
            "cents",
            ["members", "paid"],
            by=["service_year"],
            descending=True,
        )
        .withColumn("top_percent", explode(lit(list(top_percents))))
        .withColumn(
            "member_count", F.expr("(members_overall * top_percent + 99) div 100")
        )
        .filter(members_needed.between(1, col("members")))
        .select(
            "service_year",
            "top_percent",
            "member_count",
            money.cents_to_dollars(paid_cents).alias("total_paid"),
            money.cents_to_dollars("cents").alias("lowest_member_paid"),
            try_divide(paid_cents, "paid_overall").alias("paid_share"),
        )
    )


def compare_providers_to_peers(member_claims: DataFrame) -> DataFrame:
    """Compare each provider's billing and denials with specialty averages for the same procedure mix."""
    peer_keys = ["provider_specialty", "procedure_code"]
    procedure_totals = (
        member_claims.filter("billed_amount > 0")
        .dropna(subset=peer_keys)
        .groupBy("provider_id", *peer_keys)
        .agg(
            count("*").alias("claims"),
            money.sum_cents("billed_amount").alias("billed"),
            count_if(is_denied()).alias("denied"),
        )
    )
    peer_averages = procedure_totals.groupBy(*peer_keys).agg(
        (F.sum("billed") / F.sum("claims")).alias("peer_billed"),
        (F.sum("denied") / F.sum("claims")).alias("peer_denied"),
    )
    expected_billed = F.sum(col("claims") * col("peer_billed"))
    return (
        null_safe_join(procedure_totals, peer_averages, peer_keys)
        .groupBy("provider_id", "provider_specialty")
        .agg(
            F.sum("claims").alias("total_claims"),
            money.cents_to_dollars(F.sum("billed")).alias("total_billed"),
            money.cents_to_dollars(expected_billed).alias("expected_billed"),
            try_divide(F.sum("billed"), expected_billed).alias("price_index"),
            F.sum("denied").alias("denied_claims"),
            F.sum(col("claims") * col("peer_denied")).alias("expected_denied"),
        )
    )


def _nullify_duplicates_in_group(
    rows: DataFrame, column: str, group: Sequence[str]
) -> DataFrame:
    """Null out duplicates within each group, so `count` gives a distinct count without a hash table of all values."""
    is_first = (
        row_number().over(Window.partitionBy(*group, column).orderBy(column)) == 1
    )
    return repartition_by_input_size(rows, *group, column).withColumn(
        column, when(is_first, col(column))
    )
