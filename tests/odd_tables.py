"""Generate small input tables dense with edge cases. All data is synthetic and deliberately corrupted.

Low key cardinality makes duplicates, conflicting versions and reverted changes common. One delivery predates
part of the backlog, so the code under test cannot assume monotonically increasing arrival times.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.rows import claim, day, member, provider

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "soon",
        "2025-02-30",
        "03/04/2025",
        "202503",
        "2025-03 x",
        "0000-01-01",
    ),
    *(
        "2025",
        "2024-7",
        "\t2025-3-4 ",
        "2025-03-31T23:00:00",
        "1970-01-01",
        "1066-10-14",
        "9999-12-31",
    ),
]
VALID_DATES = [
    *(f"2025-03-{n}" for n in (20, 26, 27, 31)),
    "2025-04-02",
    "2024-03-05",
    "2026-05-01",
]
AMOUNTS = [None, 0.0, -0.01, 0.01, 0.03, 19.5, 199.99, 200.0, 1234.56]
STATUSES = [
    "PAID",
    "PAID",
    "paid",
    " Paid ",
    "DENIED",
    "denied ",
    "DENIED\t",
    "PENDING",
    "void",
    "",
    None,
]
STATES = ["TX", "TX", " tx ", "Texas", "CA\n", "", "  ", None]
CITIES = ["east  lake", " ÉVORA ", "o'fallon-north", "two\twords", "", None]
SPECIALTIES = ["OB/GYN", " ob/gyn", "family medicine", "Unknown", "", " ", None]
LEDGER_AMOUNTS = [
    "12.50",
    " 7 ",
    "-3.25",
    "1.5e2",
    "0.005",
    "0.015",
    "+.5",
    "$5",
    "1,250.00",
    "NaN",
    "1d",
    "",
    None,
]
FILE_LINES = [
    "C1,M1,P1,2025-03-01,A1,001,10.5,8,PAID",
    "claim_id,member_id,provider_id,service_date,diagnosis_code,procedure_code,billed,paid,claim_status",
    '"C2","",P1, 2025-03-01 ,"A1, B2",001,"1,200.00", 1.5e2 ,paid,surplus,fields',
    "C3;M1;P1",
    "C4,M1,P1,,C:\\path\\,,$5,Infinity",
    "#C5,M1,P1,,,,12500000,-0.5,  ",
    ",,,",
    "\t",
    "   ",
    "",
]


def generate_edge_case_tables(seed=11):
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    backlog_times = [day(-400), day(-45), day(0), day(250)]
    update_times = [day(-10), day(300), day(301), day(340)]
    return {
        "claims": _generate_claims(rng, 500, backlog_times),
        "members": _generate_members(rng, 22, backlog_times),
        "providers": _generate_providers(rng, 16, backlog_times),
        "claim_updates": _generate_claims(rng, 250, update_times),
        "member_updates": _generate_members(rng, 25, update_times),
        "provider_updates": _generate_providers(rng, 12, update_times[1:]),
        "claim_file_lines": _generate_file_lines(rng),
        **_generate_export_tables(rng),
        "run_records": [_generate_run_record(rng, number) for number in range(25)],
        "enrollment_changes": _generate_members(
            rng, 40, [day(-200), day(-199), day(20), day(100)]
        ),
    }


def _random_id(rng, prefix, cardinality):
    valid_id = f"{prefix}{rng.randrange(cardinality)}"
    return rng.choice([None, "", f" {valid_id}", valid_id.lower(), *[valid_id] * 30])


def _add_duplicates(rng, rows, arrival_times):
    """Append exact duplicates, plus redelivered rows with a different source file and a random arrival time."""
    redelivered = [
        row | {"source_file": "again.csv", "received_at": rng.choice(arrival_times)}
        for row in rows[::4]
    ]
    return rows + rows[::7] + redelivered


def _generate_claims(rng, count, arrival_times):
    rows = [
        claim(
            _random_id(rng, "C", 400),
            member_id=_random_id(rng, "M", 20),
            provider_id=rng.choice(
                ["P0", _random_id(rng, "P", 14), _random_id(rng, "P", 14)]
            ),
            service_date=rng.choice(
                rng.choice([EDGE_CASE_DATES, VALID_DATES, VALID_DATES])
            ),
            diagnosis_code=rng.choice(["A10.1", "B2, " * 900, None]),
            procedure_code=rng.choice(["001", "001", "002", "003", "1", None]),
            billed_amount=rng.choice(
                [*AMOUNTS, *(round(rng.lognormvariate(4, 1.5), 2) for _ in range(9))]
            ),
            paid_amount=rng.choice(AMOUNTS),
            claim_status=rng.choice(STATUSES),
            received_at=rng.choice(arrival_times),
        )
        for _ in range(count)
    ]
    outlier = claim(
        "C-huge",
        provider_id="P-unknown",
        billed_amount=12_500_000.0,
        received_at=arrival_times[0],
    )
    return _add_duplicates(rng, [*rows, outlier], arrival_times)


def _generate_members(rng, count, arrival_times):
    rows = [
        member(
            _random_id(rng, "M", 18),
            full_name=rng.choice(["Ána Test", " ", "\t", None]),
            date_of_birth=rng.choice(EDGE_CASE_DATES),
            gender=rng.choice(["F", "m", None]),
            city=rng.choice(CITIES),
            state=rng.choice(STATES),
            plan_id=rng.choice(
                ["PLAN_GOLD", "PLAN_GOLD", "plan_gold", "Unknown", "", None]
            ),
            received_at=rng.choice(arrival_times),
        )
        for _ in range(count)
    ]
    return _add_duplicates(rng, rows, arrival_times)


def _generate_providers(rng, count, arrival_times):
    rows = [
        provider(
            _random_id(rng, "P", 12),
            provider_name=rng.choice(["Test Clinic", "", None]),
            specialty=rng.choice(SPECIALTIES),
            npi=rng.choice(["1000000001", "1000000001\n", "12345", " ", None]),
            city=rng.choice(CITIES),
            state=rng.choice(STATES),
            received_at=rng.choice(arrival_times),
        )
        for _ in range(count)
    ]
    return _add_duplicates(rng, rows, arrival_times)


def _generate_file_lines(rng):
    return [
        {
            "source_file": f"file_{number}.csv",
            "line_no": line_no,
            "line_text": text,
            "received_at": day(number),
        }
        for number in (0, 40)
        for line_no, text in enumerate(
            rng.sample(FILE_LINES * 2, 2 * len(FILE_LINES)), start=1
        )
    ]


def _generate_export_tables(rng):
    timestamps = [
        "2025-01-31T23:30:00-05:00",
        "2025-02-01",
        "2025-02-03T04:05:06Z",
        "2025-02-30",
        "n/a",
        None,
    ]
    names = ["Ann", "\tPadded ", 'Quote "Q", comma', "Line\nbreak\\", "", None]
    claim_headers = [
        {
            "id": _random_id(rng, "E", 60),
            "patientid": _random_id(rng, "A", 20),
            "providerid": _random_id(rng, "D", 12),
            "servicedate": rng.choice(timestamps),
            "diagnosis1": rng.choice(["A10.1", "", None]),
            "status1": rng.choice(["OPEN", "open", " OPEN", "CLOSED", None]),
            "outstanding1": rng.choice(AMOUNTS),
            "outstandingp": rng.choice(AMOUNTS),
        }
        for _ in range(90)
    ]
    transactions = [
        {
            "row_no": row_no,
            "claimid": _random_id(rng, "E", 65),
            "txn_type": rng.choice(
                ["CHARGE", "CHARGE", "CHARGE", "PAYMENT", "PAYMENT", "charge", None]
            ),
            "amount": rng.choice(LEDGER_AMOUNTS),
            "payments": rng.choice(LEDGER_AMOUNTS),
            "procedurecode": rng.choice(["001", "002", "", None, None]),
        }
        for row_no in rng.sample(range(5_000), 350)
    ]
    patients = [
        {
            "id": _random_id(rng, "A", 24),
            "first_name": rng.choice(names),
            "last_name": rng.choice(names),
            "birthdate": rng.choice(timestamps),
            "gender": rng.choice(["f", "M", " F", "other", None]),
            "city": rng.choice(CITIES),
        }
        for _ in range(30)
    ]
    providers = [
        {
            "id": _random_id(rng, "D", 14),
            "provider_name": rng.choice(names),
            "speciality": rng.choice(
                [*SPECIALTIES, "WOMEN'S HEALTH\t", "24HR ÉCLAIR-care"]
            ),
            "city": rng.choice(CITIES),
            "state": rng.choice(STATES),
        }
        for _ in range(25)
    ]
    return {
        "export_claims": claim_headers + claim_headers[::9],
        "export_transactions": transactions,
        "export_patients": patients,
        "export_providers": providers,
    }


def _generate_run_record(rng, run_number):
    def generate_stage():
        return {
            "stage": rng.choice(["bronze", None]),
            "duration_seconds": rng.choice([0.1, 12.25, None]),
            "records_in": rng.choice([0, 50, None]),
            "records_out": rng.choice([0, 40, 70, None]),
            "status": rng.choice(
                ["success", "success", "success", "FAILED", "failed", None]
            ),
            "errors": rng.choice([[], [], None, ["twice", "twice"], [None]]),
        }

    started_at = day(run_number % 8)
    return {
        "run_id": f"run_{run_number}",
        "layer": "all",
        "started_at": started_at,
        "finished_at": started_at + timedelta(seconds=rng.random() * 100),
        "stages": [
            rng.choice([generate_stage(), generate_stage(), None])
            for _ in range(rng.randrange(4))
        ],
    }
