"""Declared schemas of every input and stored table. Column order is part of a table's definition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_SCHEMAS = {
    "claims": schema(
        claim_id=TEXT,
        member_id=TEXT,
        provider_id=TEXT,
        service_date=TEXT,
        diagnosis_code=TEXT,
        procedure_code=TEXT,
        billed_amount=NUMBER,
        paid_amount=NUMBER,
        claim_status=TEXT,
    ),
    "members": schema(
        member_id=TEXT,
        full_name=TEXT,
        date_of_birth=TEXT,
        gender=TEXT,
        city=TEXT,
        state=TEXT,
        plan_id=TEXT,
    ),
    "providers": schema(
        provider_id=TEXT,
        provider_name=TEXT,
        specialty=TEXT,
        npi=TEXT,
        city=TEXT,
        state=TEXT,
    ),
}
FEED_ID_COLUMNS = {name: feed.names[0] for name, feed in FEED_SCHEMAS.items()}

# Each landed feed row records its source file and that file's arrival time.
LANDING_METADATA = schema(source_file=TEXT, received_at=TIME)
LINEAGE = schema(
    source_file=TEXT, record_hash=TEXT, ingested_at=TIME, record_source=TEXT
)

MEMBER_CLAIMS = schema(
    claim_id=TEXT,
    member_id=TEXT,
    member_name=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    member_city=TEXT,
    member_state=TEXT,
    plan_id=TEXT,
    provider_id=TEXT,
    provider_name=TEXT,
    provider_specialty=TEXT,
    npi=TEXT,
    provider_city=TEXT,
    provider_state=TEXT,
    service_date=DATE,
    claim_month=DATE,
    diagnosis_code=TEXT,
    procedure_code=TEXT,
    claim_status=TEXT,
    billed_amount=NUMBER,
    paid_amount=NUMBER,
    patient_responsibility=NUMBER,
    is_high_cost_claim=FLAG,
    source_file=TEXT,
    ingested_at=TIME,
    last_touched_at=TIME,
    record_source=TEXT,
)
CLAIM_QUALITY_METRICS = schema(
    claim_month=DATE,
    plan_id=TEXT,
    claim_status=TEXT,
    claim_count=COUNT,
    total_billed_amount=NUMBER,
    total_paid_amount=NUMBER,
    average_patient_responsibility=NUMBER,
    source_max_last_touched_at=TIME,
)
MONTHLY_COST_BY_PLAN_STATE = schema(
    claim_month=DATE,
    plan_id=TEXT,
    member_state=TEXT,
    total_claims=COUNT,
    distinct_members=COUNT,
    distinct_providers=COUNT,
    total_billed_amount=NUMBER,
    total_paid_amount=NUMBER,
    average_paid_amount=NUMBER,
    source_max_last_touched_at=TIME,
    paid_to_billed_ratio=NUMBER,
)
PROVIDER_SPECIALTY_SUMMARY = schema(
    claim_month=DATE,
    provider_specialty=TEXT,
    provider_state=TEXT,
    total_claims=COUNT,
    distinct_providers=COUNT,
    distinct_members=COUNT,
    total_paid_amount=NUMBER,
    average_patient_responsibility=NUMBER,
    high_cost_claim_count=COUNT,
    source_max_last_touched_at=TIME,
)

LAYER_SCHEMAS = {
    "bronze": {name: schema(feed, LINEAGE) for name, feed in FEED_SCHEMAS.items()},
    "silver": {
        "member_claims": MEMBER_CLAIMS,
        "claim_quality_metrics": CLAIM_QUALITY_METRICS,
    },
    "gold": {
        "monthly_cost_by_plan_state": MONTHLY_COST_BY_PLAN_STATE,
        "provider_specialty_summary": PROVIDER_SPECIALTY_SUMMARY,
    },
}

CHECK_RESULT = schema(
    check_type=TEXT,
    column_name=TEXT,
    element_count=COUNT,
    unexpected_count=COUNT,
    success=FLAG,
)
QUALITY_REPORT = schema(
    suite_name=TEXT,
    layer=TEXT,
    dataset_name=TEXT,
    success=FLAG,
    checks=ArrayType(CHECK_RESULT),
)

STAGE_RECORD = schema(
    stage=TEXT,
    started_at=TIME,
    duration_seconds=NUMBER,
    records_in=COUNT,
    records_out=COUNT,
    status=TEXT,
    errors=ArrayType(TEXT),
    fields=MapType(TEXT, TEXT),
)
RUN_RECORD = schema(
    run_id=TEXT,
    layer=TEXT,
    started_at=TIME,
    finished_at=TIME,
    stages=ArrayType(STAGE_RECORD),
    pipeline_name=TEXT,
)

UPDATE_TABLES = {
    "claims": "claim_updates",
    "members": "member_updates",
    "providers": "provider_updates",
}

INPUT_TABLES = {
    **{name: schema(feed, LANDING_METADATA) for name, feed in FEED_SCHEMAS.items()},
    **{
        UPDATE_TABLES[name]: schema(feed, LANDING_METADATA)
        for name, feed in FEED_SCHEMAS.items()
    },
    "enrollment_changes": schema(FEED_SCHEMAS["members"], LANDING_METADATA),
    "claim_file_lines": schema(
        source_file=TEXT, line_no=COUNT, line_text=TEXT, received_at=TIME
    ),
    "export_claims": schema(
        id=TEXT,
        patientid=TEXT,
        providerid=TEXT,
        servicedate=TEXT,
        diagnosis1=TEXT,
        status1=TEXT,
        outstanding1=NUMBER,
        outstandingp=NUMBER,
    ),
    "export_transactions": schema(
        row_no=COUNT,
        claimid=TEXT,
        txn_type=TEXT,
        amount=TEXT,
        payments=TEXT,
        procedurecode=TEXT,
        notes=TEXT,
    ),
    "export_patients": schema(
        id=TEXT, first_name=TEXT, last_name=TEXT, birthdate=TEXT, gender=TEXT, city=TEXT
    ),
    "export_providers": schema(
        id=TEXT, provider_name=TEXT, speciality=TEXT, city=TEXT, state=TEXT
    ),
    "run_records": RUN_RECORD,
}


def get_feed_schema(name: str) -> StructType:
    """Return the schema of a raw feed. Raise `ValueError` if the feed is unknown."""
    return _lookup_schema(FEED_SCHEMAS, name, "feed schema")


def get_input_schema(name: str) -> StructType:
    """Return the schema of an input table. Raise `ValueError` if the table is unknown."""
    return _lookup_schema(INPUT_TABLES, name, "input table")


def get_table_schema(layer: str, name: str) -> StructType:
    """Return the schema of a stored table. Raise `ValueError` if the layer has no such table."""
    return _lookup_schema(LAYER_SCHEMAS.get(layer, {}), name, f"{layer} table")


def _lookup_schema(
    schemas: Mapping[str, StructType], name: str, kind: str
) -> StructType:
    if name not in schemas:
        raise ValueError(f"Unknown {kind} {name!r}; choose from {sorted(schemas)}")
    return schemas[name]
