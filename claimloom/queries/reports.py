"""Exact and approximate cost and utilization reports, and the masked extract for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.dates import truncate_to_month, utc_date
from claimloom.operators import costs, enrollment, sketches
from claimloom.operators.changes import high_watermark
from claimloom.operators.history import build_scd2_versions
from claimloom.operators.joins import union_all
from claimloom.operators.masking import mask_member_claims
from claimloom.queries.shared import (
    load_initial_member_claims,
    write_and_read_back,
    load_valid_claims,
)
from claimloom.sources.inputs import Inputs
from claimloom.sources.tables import is_bulk

# Spark redacts the values of config keys containing "secret" from its logs.
MASKING_SECRET_SETTING = "spark.claimloom.masking.secret"


def quarterly_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarterly regulatory report by plan and state, with subtotals."""
    return write_and_read_back(
        costs.quarterly_costs(load_initial_member_claims(spark, data_dir)),
        "quarterly-costs",
    )


def provider_peer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's prices and denials with those of specialty peers for the same procedures."""
    return costs.compare_providers_to_peers(load_initial_member_claims(spark, data_dir))


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag triangle of cumulative paid amounts by service month and reporting lag."""
    return costs.build_lag_triangle(load_valid_claims(spark, data_dir))


def unreported_claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reserve for incurred but not reported (IBNR) claims per service month."""
    return costs.estimate_ibnr_reserve(load_valid_claims(spark, data_dir))


def cost_by_plan_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cost by the member's plan as of the service date and by their current plan."""
    return costs.attribute_cost_to_plans(
        load_valid_claims(spark, data_dir),
        _build_member_versions(Inputs(spark, data_dir)),
    )


def member_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return covered members, cost per member (PMPM) and claims per 1,000 members by plan and month."""
    inputs = Inputs(spark, data_dir)
    last_month = truncate_to_month(
        utc_date(high_watermark(inputs.read("claims"), "received_at"))
    )
    return enrollment.compute_member_month_rates(
        load_valid_claims(spark, data_dir), _build_member_versions(inputs), last_month
    )


def member_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return yearly utilization features per member."""
    return write_and_read_back(
        costs.member_year_features(load_valid_claims(spark, data_dir)),
        "member-year-features",
    )


def member_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each year's payments attributable to the top 1, 5, 20 and 50 percent of members by cost."""
    return costs.compute_cost_concentration(load_valid_claims(spark, data_dir))


def masked_member_claims(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Write and return member claims with tokenized IDs and without names, cities or full dates.

    Pass the secret, or set it as `spark.claimloom.masking.secret`. There is no default.
    """
    secret = secret or spark.conf.get(MASKING_SECRET_SETTING, None)
    masked_df = mask_member_claims(load_initial_member_claims(spark, data_dir), secret)
    return write_and_read_back(
        masked_df,
        "masked-member-claims",
        clustered=is_bulk(Inputs(spark, data_dir).read("claims")),
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per plan and month, then merge them to estimate distinct members and providers per period."""
    stored_sketches = write_and_read_back(
        sketches.monthly_sketches(load_initial_member_claims(spark, data_dir)),
        "monthly-sketches",
    )
    return sketches.estimate_distinct_rollup(stored_sketches)


def approx_billed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of billed amounts per specialty."""
    return sketches.estimate_billed_quantiles(
        load_initial_member_claims(spark, data_dir)
    )


def approx_heavy_billers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider and procedure pairs with at least 0.1% of all claims, using a frequent-items sketch."""
    return sketches.find_heavy_billers(load_valid_claims(spark, data_dir))


def _build_member_versions(inputs: Inputs) -> DataFrame:
    member_records = union_all(
        inputs.read(name)
        for name in ("members", "enrollment_changes", "member_updates")
    )
    return build_scd2_versions(member_records, "members")
