"""Tests for the iterative and combinatorial operators against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from claimloom.operators import propagation
from claimloom.operators.billing_patterns import co_billed_procedures, repeat_episodes
from claimloom.operators.clipping import compute_clipped_baselines
from claimloom.operators.graph import connected_components
from claimloom.operators.propagation import propagate_risk
from claimloom.operators.rings import find_billing_rings, find_provider_links
from claimloom.queries import fraud
from claimloom.queries.shared_sql import VALID_CLAIMS
from claimloom.schemas import COUNT, schema
from claimloom.session import create_small_df
from claimloom.sources.scratch import ScratchSpace
from tests.comparing import fetch_rows, to_sorted_tuples
from tests.rows import claim, create_cleaned_claims, create_enriched_claims, provider


def solve_risk_propagation(claims):
    """Compute reference risk scores by solving the two propagation equations as one linear system."""
    providers, members = (
        sorted({row[key] for row in claims}) for key in ("provider_id", "member_id")
    )
    provider_index, member_index = (
        {node_id: index for index, node_id in enumerate(ids)}
        for ids in (providers, members)
    )
    daily_counts = Counter(
        (row["provider_id"], row["service_date"])
        for row in claims
        if row["service_date"]
    )
    adjacency = np.zeros((len(providers), len(members)))
    burst_flags = defaultdict(list)
    for row in claims:
        adjacency[
            provider_index[row["provider_id"]], member_index[row["member_id"]]
        ] = 1
        burst_flags[row["provider_id"]].append(
            daily_counts[row["provider_id"], row["service_date"]] >= 10
        )
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)) @ (
        adjacency / adjacency.sum(axis=0)
    ).T
    burst_shares = np.array(
        [np.mean(burst_flags[provider_id]) for provider_id in providers]
    )
    return dict(
        zip(
            providers,
            np.linalg.solve(
                np.eye(len(providers)) - transition_matrix / 2, burst_shares / 2
            ),
        )
    )


def test_connected_components_on_long_chains_with_random_node_ids(spark):
    nodes = random.Random(1).sample(range(1_000), 302)
    chains = [nodes[:200], nodes[200:300], nodes[300:]]
    edges = [
        {"low": min(pair), "high": max(pair)}
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]
    with ScratchSpace(spark) as scratch:
        labels = to_sorted_tuples(
            connected_components(
                create_small_df(spark, edges, schema(low=COUNT, high=COUNT)), scratch
            )
        )
    assert labels == sorted((node, min(chain)) for chain in chains for node in chain)


@pytest.mark.parametrize(
    ("seed", "busy_members", "crowd"), [(1, 1, 32), (2, 1, 4), (3, 3, 4), (4, 2, 0)]
)
def test_provider_links_match_pairwise_comparison(spark, seed, busy_members, crowd):
    rng = random.Random(seed)
    rows = [
        claim(
            member_id=f"M{rng.randrange(rng.choice([busy_members, 25]))}",
            provider_id=f"P{rng.randrange(30)}",
            procedure_code=rng.choice("ab"),
            service_date=f"2025-03-{rng.randint(10, 31)}",
        )
        for _ in range(400)
    ]
    shared_members = defaultdict(set)
    for a, b in combinations(sorted(rows, key=lambda row: row["provider_id"]), 2):
        gap = date.fromisoformat(a["service_date"]) - date.fromisoformat(
            b["service_date"]
        )
        if (a["member_id"], a["procedure_code"]) == (
            b["member_id"],
            b["procedure_code"],
        ) and abs(gap.days) <= 6:
            shared_members[a["provider_id"], b["provider_id"]].add(a["member_id"])
    expected = sorted(
        (low, high)
        for (low, high), members in shared_members.items()
        if low != high and len(members) > 1
    )
    with ScratchSpace(spark) as scratch:
        assert (
            to_sorted_tuples(
                find_provider_links(
                    create_cleaned_claims(spark, rows), 6, scratch, crowd
                )
            )
            == expected
            != []
        )


def test_billing_rings_avoid_join_explosion_on_hot_member_key(spark):
    """A self-join of these 60,000 providers would produce 1.8 billion pairs."""
    rows = [claim(member_id="placeholder", provider_id=f"P{i}") for i in range(60_000)]
    rows += [
        claim(member_id="real", provider_id=provider_id) for provider_id in ("P7", "P8")
    ]
    assert to_sorted_tuples(find_billing_rings(create_cleaned_claims(spark, rows))) == [
        ("P7", "P7", 2, 1),
        ("P8", "P7", 2, 1),
    ]


def test_billing_rings_avoid_join_explosion_on_two_hot_member_keys(spark):
    """All providers match on the first member; only two match on the second, which has more visits."""
    rows = [claim(member_id="first", provider_id=f"P{i}") for i in range(40_000)]
    rows += [
        claim(member_id="second", provider_id=f"P{n // 2}", procedure_code=str(n))
        for n in range(80_000)
    ]
    rows += [
        claim(member_id="second", provider_id=provider_id)
        for provider_id in ("P7", "P8")
    ]
    assert to_sorted_tuples(find_billing_rings(create_cleaned_claims(spark, rows))) == [
        ("P7", "P7", 2, 1),
        ("P8", "P7", 2, 1),
    ]


def test_propagation_salts_hot_keys_and_does_not_reshuffle_edges(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(propagation, "EDGES_PER_SLICE", 3)
    original_next_scores = propagation._next_scores
    plans = []

    def capture_plan(*args):
        scores_df = original_next_scores(*args)
        plans.append(scores_df._jdf.queryExecution().executedPlan().toString())
        return scores_df

    monkeypatch.setattr(propagation, "_next_scores", capture_plan)
    rows = [claim(provider_id="busy", member_id=f"M{i}") for i in range(10)]
    rows += [claim(provider_id=f"P{i}", member_id="M0") for i in range(10)]
    scores = dict(
        to_sorted_tuples(
            propagate_risk(create_cleaned_claims(spark, rows), tolerance=0.05),
            "provider_id",
            "risk_score",
        )
    )
    assert scores == pytest.approx(solve_risk_propagation(rows), rel=0.05)
    edge_join_subplans = re.findall(
        r"SortMergeJoin \[\w+#\d+, slice(?s:.*?)InMemoryRelation", plans[-1]
    )
    assert len(edge_join_subplans) == 2 and "Exchange" not in "".join(
        edge_join_subplans
    )


def test_risk_is_accurate_for_distant_providers_and_zero_when_disconnected(spark):
    rows = [claim(provider_id="P0", member_id="M0")] * 10
    rows += [
        claim(provider_id=f"P{hop + offset}", member_id=f"M{hop}")
        for hop in range(6)
        for offset in (0, 1)
    ]
    rows += [claim(provider_id="apart", member_id="alone", service_date=None)] * 10
    scores = dict(
        to_sorted_tuples(
            propagate_risk(create_cleaned_claims(spark, rows)),
            "provider_id",
            "risk_score",
        )
    )
    assert scores == pytest.approx(solve_risk_propagation(rows), rel=1e-3, abs=0)
    assert 0 == scores["apart"] < scores["P6"] < 1e-4


def test_risk_scores_match_reference_on_full_tables(spark, tables):
    scores = dict(
        to_sorted_tuples(
            fraud.provider_risk_propagation(spark, tables.folder),
            "provider_id",
            "risk_score",
        )
    )
    assert scores == pytest.approx(
        solve_risk_propagation(fetch_rows(tables.duck, VALID_CLAIMS)), rel=1e-3, abs=0
    )


@pytest.mark.parametrize("reach_dollars", [0.01, 150, 100_000])
def test_sigma_clipping_is_independent_of_amount_range_per_pass(spark, reach_dollars):
    rng = random.Random(3)
    amounts = {
        "Skewed": [round(rng.lognormvariate(4, 1.2), 2) for _ in range(400)] * 2,
        "Flat": [49.99] * 20,
    }
    expected = []
    for specialty, original in sorted(amounts.items()):
        inliers, iterations = np.array(original), 0
        while np.ptp(inliers) and inliers.max() > inliers.mean() + 3 * inliers.std():
            inliers = inliers[inliers <= inliers.mean() + 3 * inliers.std()]
            iterations = iterations + 1
        expected.append(
            (
                specialty,
                iterations,
                len(inliers),
                len(original) - len(inliers),
                pytest.approx(inliers.mean()),
            )
        )

    rows = [
        claim(provider_id=name, billed_amount=amount)
        for name in amounts
        for amount in amounts[name]
    ]
    claims_df = create_enriched_claims(
        spark, rows, providers=[provider(name, specialty=name) for name in amounts]
    )
    baselines_df = compute_clipped_baselines(claims_df, reach_dollars=reach_dollars)
    assert to_sorted_tuples(baselines_df, *baselines_df.columns[:5]) == expected


def test_co_billing_avoids_subset_explosion_on_large_visit(spark):
    rows = [claim(member_id="huge", procedure_code=str(code)) for code in range(300)]
    rows += [
        claim(member_id=f"M{visit}", procedure_code=code)
        for visit in range(2)
        for code in "1233"
    ]
    rows += [claim(member_id="single", procedure_code="1")]
    assert to_sorted_tuples(
        co_billed_procedures(create_cleaned_claims(spark, rows))
    ) == [
        (codes, len(codes.split("+")), 3, 0.75)
        for codes in ("1+2", "1+2+3", "1+3", "2+3")
    ]


def test_episodes_split_on_gaps_over_six_days(spark):
    rows = [
        claim(service_date=f"2025-03-{n}", provider_id=f"P{n % 2}")
        for n in (1, 1, 7, 12, 19, 26, 26)
    ]
    rows.append(claim(service_date="2025-03-16", claim_status="DENIED"))
    assert to_sorted_tuples(
        repeat_episodes(create_cleaned_claims(spark, rows)).drop(
            "member_id", "procedure_code"
        )
    ) == [
        (date(2025, 3, 1), date(2025, 3, 12), 4, 2, 320.0, 160.0),
        (date(2025, 3, 26), date(2025, 3, 26), 2, 1, 160.0, 0.0),
    ]
