"""The three fraud rules and their configurations for the scheduled report and the dashboard feed.

Each rule first aggregates claims into *evidence*, one row per suspicious member-day, provider-day or
specialty, which is then joined back to the claims. A window over the claims would be more concise, but would
process a skewed key, such as a high-volume laboratory or a large specialty, in a single task.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    stddev_pop,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from claimloom.functions.moments import Moments, next_double_down
from claimloom.operators.enrich import is_denied


@dataclass(frozen=True)
class FraudRule(ABC):
    """Base class for fraud rules on member claims. `name` labels the rule's flags."""

    keys: ClassVar[tuple[str, ...]]

    name: str

    @abstractmethod
    def evidence(self, claims: DataFrame) -> DataFrame:
        """Compute the metrics that the rule evaluates, with at most one row per value of `keys`."""

    @abstractmethod
    def severity(self) -> Column:
        """Return the flag severity for a claim joined to its evidence, or null if it is not flagged."""


@dataclass(frozen=True)
class RepeatBillingRule(FraudRule):
    """Flag a procedure billed again for the same member on the same day or within `lookback_days`.

    Attributes:
        skips_denied: Exclude denied claims and claims with no status.
        skips_undated: Exclude claims with no service date. Otherwise they count as duplicates of each other.
    """

    keys = ("member_id", "procedure_code", "service_date")

    lookback_days: int = 6
    skips_denied: bool = True
    skips_undated: bool = False
    level: str = "high"

    def applies(self) -> Column:
        """Return whether the rule applies to a claim."""
        status_filter = ~is_denied() if self.skips_denied else lit(True)
        return (
            status_filter & isnotnull("service_date")
            if self.skips_undated
            else status_filter
        )

    def repeated_days(self, daily_counts: DataFrame) -> DataFrame:
        """Keep days with multiple claims in the lookback window. Expects one row per `keys` with `claims_on_day`."""
        window = (
            Window.partitionBy("member_id", "procedure_code")
            .orderBy(unix_date("service_date"))
            .rangeBetween(-self.lookback_days, Window.currentRow)
        )
        rolling_counts = daily_counts.withColumn(
            "claims_in_7d_window", F.sum("claims_on_day").over(window)
        )
        return rolling_counts.filter("claims_in_7d_window > 1")

    def evidence(self, claims: DataFrame) -> DataFrame:
        daily_counts = (
            claims.filter(self.applies())
            .groupBy(*self.keys)
            .agg(count("*").alias("claims_on_day"))
        )
        return self.repeated_days(daily_counts).drop("claims_on_day")

    def severity(self) -> Column:
        return when(self.applies() & isnotnull("claims_in_7d_window"), self.level)


@dataclass(frozen=True)
class BurstRule(FraudRule):
    """Flag claims when a provider bills at least `min_claims` for one service date.

    Attributes:
        skips_undated: Exclude claims with no service date. Otherwise they are grouped as one day per provider.
    """

    keys = ("provider_id", "service_date")

    min_claims: int = 10
    critical_claims: int = 20
    skips_undated: bool = False
    level: str = "high"
    critical_level: str = "critical"

    def evidence(self, claims: DataFrame) -> DataFrame:
        eligible_claims = (
            claims.dropna(subset=["service_date"]) if self.skips_undated else claims
        )
        daily_counts = eligible_claims.groupBy(*self.keys).agg(
            count("*").alias("claims_on_day")
        )
        return daily_counts.filter(col("claims_on_day") >= self.min_claims)

    def severity(self) -> Column:
        claim_count = col("claims_on_day")
        critical_case = when(claim_count >= self.critical_claims, self.critical_level)
        return critical_case.when(claim_count >= self.min_claims, self.level)


@dataclass(frozen=True)
class AmountRule(FraudRule):
    """Flag claims billed at least `sigmas` standard deviations above their specialty's mean.

    Attributes:
        positive_only: Compute the baseline from positive amounts only.
        sample_stddev: Use the sample rather than the population standard deviation.
        strictly_above: Do not flag amounts equal to the threshold.
        needs_spread: Exclude zero-variance specialties, where every amount equals the threshold.
        skips_unknown_specialty: Exclude claims with no specialty. Otherwise they form one group.
    """

    keys = ("provider_specialty",)

    sigmas: float = 3
    critical_sigmas: float = 5
    positive_only: bool = True
    sample_stddev: bool = False
    strictly_above: bool = False
    needs_spread: bool = False
    skips_unknown_specialty: bool = True
    level: str = "high"
    critical_level: str = "critical"

    def baselines(self, claims: DataFrame) -> DataFrame:
        """Compute the unrounded mean, standard deviation and both thresholds for each specialty.

        Falls back to floating point for a specialty with an amount too extreme for exact sums.
        """
        eligible_claims = (
            claims.filter("billed_amount > 0") if self.positive_only else claims
        )
        billed_cents = rint(col("billed_amount") * 100).try_cast("long")
        is_exact = count(billed_cents) == count("billed_amount")
        stddev_fn = stddev_samp if self.sample_stddev else stddev_pop
        stats = eligible_claims.groupBy(*self.keys).agg(
            when(is_exact, Moments.aggregate(billed_cents).pack()).alias("sums"),
            avg("billed_amount").alias("mean"),
            stddev_fn("billed_amount").alias("deviation"),
        )
        moments = Moments.unpack(col("sums"))

        def compute_threshold(sigmas: float) -> Column:
            return coalesce(
                moments.threshold(sigmas, self.sample_stddev),
                stats["mean"] + sigmas * stats["deviation"],
            )

        return stats.select(
            *self.keys,
            coalesce(moments.mean(), "mean").alias("specialty_avg"),
            coalesce(moments.stddev(self.sample_stddev), "deviation").alias(
                "specialty_stddev"
            ),
            compute_threshold(self.sigmas).alias("threshold_3sigma"),
            compute_threshold(self.critical_sigmas).alias("critical_threshold"),
        )

    def baseline_columns(self, moments: Moments) -> list[Column]:
        """Return the baseline's mean, standard deviation and threshold columns."""
        return [
            moments.mean().alias("specialty_avg"),
            moments.stddev(self.sample_stddev).alias("specialty_stddev"),
            self.threshold(moments).alias("threshold_3sigma"),
        ]

    def threshold(self, moments: Moments) -> Column:
        """Return the outlier threshold for billed amounts with the given moments."""
        return moments.threshold(self.sigmas, self.sample_stddev)

    def usable(self, baselines: DataFrame) -> DataFrame:
        """Filter the baselines according to `skips_unknown_specialty` and `needs_spread`."""
        if self.skips_unknown_specialty:
            baselines = baselines.dropna(subset=["provider_specialty"])
        return (
            baselines.filter("specialty_stddev > 0") if self.needs_spread else baselines
        )

    def evidence(self, claims: DataFrame) -> DataFrame:
        return self.usable(self.baselines(claims))

    def severity(self) -> Column:
        billed = col("billed_amount")
        threshold = col("threshold_3sigma")
        is_critical = billed >= col("critical_threshold")
        is_outlier = billed > threshold if self.strictly_above else billed >= threshold
        return when(
            is_outlier, when(is_critical, self.critical_level).otherwise(self.level)
        )

    def z_score(self) -> Column:
        """Return the billed amount's z-score against its baseline, or null if the baseline has no variance.

        The score is clamped so that, regardless of rounding error, it reaches `critical_sigmas` if and only if
        the amount reaches the critical threshold.
        """
        billed = col("billed_amount")
        critical_threshold = col("critical_threshold")
        sigmas = lit(float(self.critical_sigmas))
        raw_score = try_divide(billed - col("specialty_avg"), "specialty_stddev")
        return (
            when(raw_score.isNull(), None)
            .when(billed > critical_threshold, greatest(raw_score, sigmas))
            .when(
                billed < critical_threshold, least(raw_score, next_double_down(sigmas))
            )
            .otherwise(sigmas)
        )


class RuleSet(NamedTuple):
    """One configured fraud rule of each type."""

    repeats: RepeatBillingRule
    bursts: BurstRule
    amounts: AmountRule


REPORT_RULE_SET = RuleSet(
    RepeatBillingRule("DUPLICATE_CLAIM_7D"),
    BurstRule("HIGH_VOLUME_PROVIDER_DAY"),
    AmountRule("AMOUNT_ANOMALY_3SIGMA"),
)

FEED_RULE_SET = RuleSet(
    RepeatBillingRule(
        "DUPLICATE_CLAIM",
        lookback_days=7,
        skips_denied=False,
        skips_undated=True,
        level="HIGH",
    ),
    BurstRule(
        "HIGH_VOLUME_PROVIDER",
        skips_undated=True,
        level="HIGH",
        critical_level="CRITICAL",
    ),
    AmountRule(
        "AMOUNT_ANOMALY",
        positive_only=False,
        sample_stddev=True,
        strictly_above=True,
        needs_spread=True,
        skips_unknown_specialty=False,
        level="MEDIUM",
        critical_level="MEDIUM",
    ),
)
