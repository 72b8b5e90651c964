"""Mask personal health identifiers in member claims for publication."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, struct, unhex, year
from pyspark.sql.types import BinaryType

from claimloom.schemas import schema
from claimloom.session import create_small_df

# Allowlist of columns that analysts may see unmasked. All other columns are excluded.
PUBLIC_COLUMNS = (
    "gender",
    "member_state",
    "plan_id",
    "provider_id",
    "provider_specialty",
    "claim_month",
    "diagnosis_code",
    "procedure_code",
    "claim_status",
    "billed_amount",
    "paid_amount",
)

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_PADDING = {"inner": 0x36, "outer": 0x5C}


def mask_member_claims(member_claims: DataFrame, secret: str) -> DataFrame:
    """Tokenize claim and member IDs, generalize dates to a year or month, and drop names.

    A token is the HMAC-SHA256 of `claim:<id>` or `member:<id>`, keyed with the secret. Tokens are deterministic
    across runs with the same secret and cannot be reversed by brute-forcing IDs without it.
    """
    if not secret:
        raise ValueError("Masking needs a secret")
    key = _hmac_key(member_claims.sparkSession, secret.encode())
    return member_claims.select(
        _hmac(key, concat(lit("claim:"), "claim_id")).alias("claim_token"),
        _hmac(key, concat(lit("member:"), "member_id")).alias("member_token"),
        year("date_of_birth").alias("birth_year"),
        *PUBLIC_COLUMNS,
    )


def _hmac_key(spark: SparkSession, secret: bytes) -> Column:
    """Return both padded keys as a scalar subquery, since a literal would leak into query plans and event logs."""
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    block = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = {
        name: bytes(byte ^ padding for byte in block)
        for name, padding in _PADDING.items()
    }
    key_df = create_small_df(
        spark, [padded_keys], schema(inner=BinaryType(), outer=BinaryType())
    )
    return key_df.select(struct("*")).scalar()


def _hmac(key: Column, message: Column) -> Column:
    inner_digest = unhex(sha2(concat(key["inner"], message.cast("binary")), 256))
    return sha2(concat(key["outer"], inner_digest), 256)
