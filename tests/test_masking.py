"""Tests for the masked extract. All secrets are dummy test values."""

from __future__ import annotations

import hmac

import pytest

from claimloom.operators.masking import mask_member_claims
from claimloom.queries import reports, reports_sql
from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.rows import claim, create_enriched_claims


@pytest.mark.parametrize(
    "secret", ["made-up", "made-up and longer than one block " * 3]
)
def test_tokens_are_hmacs_of_ids(spark, secret):
    masked_df = mask_member_claims(
        create_enriched_claims(spark, [claim("ü1", member_id="ü1")]), secret
    )
    expected = [
        hmac.digest(secret.encode(), f"{id_type}:ü1".encode(), "sha256").hex()
        for id_type in ("claim", "member")
    ]
    assert to_sorted_tuples(masked_df, "claim_token", "member_token") == [
        tuple(expected)
    ]


def test_secret_does_not_leak_into_query_plan(spark, capsys):
    mask_member_claims(create_enriched_claims(spark, [claim()]), "made-up").explain(
        extended=True
    )
    plans = capsys.readouterr().out.lower()
    hex_keys = [
        bytes(byte ^ padding for byte in b"made-up").hex()
        for padding in (0, 0x36, 0x5C)
    ]
    assert not [
        key_variant for key_variant in ["made-up", *hex_keys] if key_variant in plans
    ]


def test_extract_requires_secret_and_exposes_only_public_columns(
    spark, tables, configure
):
    with pytest.raises(ValueError, match="needs a secret"):
        reports.masked_member_claims(spark, tables.folder)
    configure({reports.MASKING_SECRET_SETTING: "made-up"})
    without_tokens_df = reports.masked_member_claims(spark, tables.folder).drop(
        "claim_token", "member_token"
    )
    assert_matches_sql(
        without_tokens_df, tables.duck, reports_sql.MASKED_CLAIMS_WITHOUT_TOKENS
    )
