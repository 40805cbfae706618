"""Test reports on small handcrafted inputs against manually calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, at
from wardlake.plans.registry import all_jobs
from wardlake.session import ALLOW_DUPLICATE_KEYS_SETTING
from wardlake.specs import STAGED_ENTITIES

DAY = {day: at(f"2024-06-{day:02d}") for day in range(1, 10)}
NAN = float("nan")


def row(file: str | None = "f", time=DAY[1], ingested=DAY[1], **values) -> dict:
    """Build a staged row. The `report` fixture sets its `row_id` to its list index."""
    return {
        "file_metadata": {"file_path": file, "file_modification_time": time},
        "ingest_time": ingested,
        **values,
    }


def visit(encounter_id: str | None, patient_id: str | None = "p", **values) -> dict:
    return row(encounter_id=encounter_id, patient_id=patient_id, **values)


def make_transaction(transaction_id: str | None, **values) -> dict:
    amounts = {
        name: Decimal(values[name]) for name in ("amount", "payments") if name in values
    }
    return row(claims_transaction_id=transaction_id, **values | amounts)


def make_event(
    event_id: str, details, time=DAY[1], kind: str = "flow_progress"
) -> dict:
    text = json.dumps(details) if isinstance(details, dict) else details
    return {
        "event_id": event_id,
        "event_time": time,
        "event_type": kind,
        "flow_name": "f",
        "details": text,
    }


@pytest.fixture
def report(spark, data_root, tmp_path):
    """Run a job on tables given as row lists, with duplicate JSON keys disallowed. Omitted stage tables are empty."""
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "false")

    def run_job(job_name: str, **tables: list[dict]):
        for name, rows in (dict.fromkeys(STAGED_ENTITIES, []) | tables).items():
            file = (
                f"{name}_stage.parquet"
                if name in STAGED_ENTITIES
                else f"{name}.parquet"
            )
            rows_with_ids = [
                {"row_id": row_id, **values} for row_id, values in enumerate(rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(
                    rows_with_ids, pq.read_schema(data_root / "sf0.001" / file)
                ),
                tmp_path / file,
            )
        return all_jobs()[job_name](session, str(tmp_path))

    return run_job


def test_key_constraints(report):
    patients = [
        row(patient_id=patient_id)
        for patient_id in ("a", "a", "a", "A", "", "", None, None)
    ]
    conditions = [
        row(condition_code="1"),
        row(condition_code="1"),
        row(condition_code="1", system="s"),
        row(),
        row(),
    ]
    assert_rows_equal(
        report("key_constraints", patients=patients, conditions=conditions),
        [
            ("patients", "not_null:patient_id", 8, 2, None),
            ("patients", "primary_key", 8, 5, 2),
            ("conditions", "primary_key", 5, 2, 1),
            ("encounters", "not_null:encounter_id", 0, 0, None),
            ("encounters", "not_null:encounter_start_date", 0, 0, None),
            ("encounters", "primary_key", 0, 0, 0),
            ("medications", "primary_key", 0, 0, 0),
            ("claims_transactions", "not_null:claims_transaction_id", 0, 0, None),
            ("claims_transactions", "primary_key", 0, 0, 0),
        ],
    )


def test_quality_report(report):
    progress = {
        "status": "OK",
        "metrics": {"z": "é", "num_output_records": "7"},
        "data_quality": {"dropped_records": "n/a"},
    }
    events = [
        *[make_event("twice", {"flow_progress": progress})] * 2,
        make_event("odd members", {"a": 5, "b": {"Status": "OK", "metrics": None}}),
        make_event("repeated name", '{"a":1,"a":{"status":"B"}}'),
        make_event("other kind", {"a": 1}, kind="FLOW_PROGRESS"),
        *(
            make_event("none", text)
            for text in (
                None,
                "[1]",
                '1},{"y":2',
                '{"flow_progress":{"status":"X"}}}] junk',
            )
        ),
    ]
    expected_values = (
        "OK",
        None,
        7,
        '{"dropped_records":"n/a"}',
        '{"num_output_records":"7","z":"é"}',
        None,
    )
    assert_rows_equal(
        report("quality_report", flow_events=events).drop("event_time", "flow_name"),
        [
            *[("twice", "flow_progress", *expected_values)] * 2,
            *(("odd members", key, *[None] * 6) for key in "ab"),
            ("repeated name", "a", "B", *[None] * 5),
        ],
    )


def test_json_extract_accepts_only_valid_json(report):
    expected = {
        '{"create_update":{"cause":"A"}},"x":1': (False, None),
        '1},{"y":2': (False, None),
        '{"flow_progress":{"status":"X"}}}] junk': (False, None),
        '{"a":1,"a":2,"create_update":{"cause":"B"}}': (True, "B"),
        " null ": (True, None),
    }
    result = report(
        "json_extract", flow_events=[make_event(text, text) for text in expected]
    )
    assert_rows_equal(
        result.select("event_id", "is_json", "cause"),
        [(text, *values) for text, values in expected.items()],
    )


def test_event_log_table_names(report):
    def make_api_call(call_id: int, day: int, full_name, **properties) -> dict:
        prefixed = {
            f"spark.internal.streaming_table.internal_{key}": value
            for key, value in properties.items()
        }
        return {
            "call_id": call_id,
            "called_at": DAY[day],
            "response": json.dumps({"full_name": full_name, "properties": prefixed}),
        }

    calls = [
        make_api_call(9, 1, "t", catalog="old", schema="old"),
        make_api_call(1, 2, "t", catalog="tied", schema="tied"),
        make_api_call(2, 2, "t", catalog="c", schema="s"),
        make_api_call(3, 1, "T", catalog="old", schema="old"),
        make_api_call(4, 2, "T", catalog="c", schema=None),
        make_api_call(5, 2, 7, catalog="c", schema="s"),
        {"call_id": 6, "called_at": DAY[3], "response": '{"full_name": "t"'},
    ]
    assert_rows_equal(
        report("event_log_table_names", api_calls=calls),
        [("t", "c", "s", "c.s.__event_log"), ("T", "c", None, None)],
    )


def test_rule_failure_trend(report):
    def make_expectation_event(
        event_id: str, day: int, passed, failed, name="r"
    ) -> dict:
        result = {
            "dataset": "d",
            "name": name,
            "passed_records": passed,
            "failed_records": failed,
        }
        return make_event(
            event_id,
            {"flow_progress": {"data_quality": {"expectations": [result]}}},
            DAY[day],
        )

    events = [
        *[make_expectation_event("a", 1, 0, 4)] * 2,
        make_expectation_event("b", 7, "3", 1),
        make_expectation_event("c", 8, "n/a", None),
        make_expectation_event("d", 8, 1, 1, name=5),
    ]
    assert_rows_equal(
        report("rule_failure_trend", flow_events=events).drop("dataset", "rule_name"),
        [
            (date(2024, 6, 1), 0, 4, 1.0, 1.0),
            (date(2024, 6, 7), 3, 1, 0.25, 0.625),
            (date(2024, 6, 8), 0, 0, None, 0.25),
        ],
    )


def test_late_rows_report(report):
    transactions = [
        make_transaction("t", time=DAY[5], ingested=DAY[6]),
        make_transaction("t", time=DAY[1], ingested=DAY[6]),
        make_transaction("t", time=DAY[5], ingested=DAY[7]),
        make_transaction("t", time=DAY[5] - timedelta(seconds=1.9), ingested=DAY[7]),
        make_transaction("t", time=None, ingested=DAY[7]),
        make_transaction(None, time=DAY[5], ingested=DAY[6]),
        make_transaction(None, time=DAY[1], ingested=DAY[7]),
    ]
    assert_rows_equal(
        report("late_rows_report", claims_transactions=transactions),
        [(3, "t", "f", DAY[7], DAY[5], 1)],
    )


def test_sequence_conflicts(report):
    encounters = [
        *[visit("repeat", total_claim_cost=NAN)] * 2,
        *(
            visit("settled", description=text, time=DAY[day])
            for text, day in (("a", 1), ("b", 1), ("c", 2))
        ),
        *[visit("untimed", description="a", time=None)] * 2,
        visit("untimed", "P", time=None),
        visit("untimed", None, time=DAY[2]),
    ]
    assert_rows_equal(
        report("sequence_conflicts", encounters=encounters),
        [("untimed", None, 3, 2, ("description", "patient_id"))],
    )


def test_layer_reconciliation(report):
    encounters = [
        visit("e1", file="old"),
        visit("e2", file="old"),
        *[visit("e1", file="new", time=DAY[2])] * 2,
        visit("e2", None, file="new", time=DAY[2]),
        visit("e2", file=None, time=None),
    ]
    assert_rows_equal(
        report("layer_reconciliation", encounters=encounters).drop("entity"),
        [("old", 2, 0, 1, 1), ("new", 3, 1, 1, 1), (None, 1, 0, 1, 0)],
    )


def test_quarantine_backlog(report):
    encounters = [
        *(visit("a", None, ingested=DAY[day]) for day in (3, 2)),
        *(visit("b", patient_id) for patient_id in ("p", None)),
        *(visit("c", patient_id) for patient_id in (None, "p")),
        visit("c", None, time=None),
        visit("sound"),
        visit(None, None),
    ]
    assert_rows_equal(
        report("quarantine_backlog", encounters=encounters),
        [
            ("a", 2, DAY[2], None, "missing"),
            ("b", 1, DAY[1], 2, "stale"),
            ("c", 2, DAY[1], 5, "replaced"),
        ],
    )


def test_encounter_date_checks(report):
    microsecond = timedelta(microseconds=1)
    periods = {
        "born that day": (DAY[2], DAY[2]),
        "died that day": (DAY[5] - microsecond, None),
        "early": (DAY[2] - microsecond, DAY[1]),
        "late": (DAY[5], None),
        "undated": (None, DAY[1]),
    }
    encounters = [
        visit(name, encounter_start_date=start, encounter_end_date=end)
        for name, (start, end) in periods.items()
    ]
    orphan = visit("stranger", "unknown", encounter_start_date=DAY[1])
    patient = row(
        patient_id="p", birthdate=date(2024, 6, 2), deathdate=date(2024, 6, 4)
    )
    assert_rows_equal(
        report(
            "encounter_date_checks",
            encounters=[*encounters, orphan],
            patients=[patient],
        ).drop("patient_id"),
        [
            ("early", ("before_birth", "ends_before_start")),
            ("late", ("after_death",)),
            ("undated", ("start_missing",)),
        ],
    )


def test_resent_files(report):
    files = {
        ("z first", "x", 1): ["Id", "a", "b", "b"],
        ("reordered", "x", 2): ["ID", "b", "", "ID", "b", "a"],
        ("fewer", "x", 2): ["Id", "a", "b"],
        ("other counts", "x", 2): ["Id", "a", "a", "b"],
        ("tie a", "y", 2): ["Id", "a", "b", "b"],
        ("tie b", "y", 2): ["Id", "a", "b", "b"],
        ("header only", "y", 1): ["Id"],
    }
    lines = [
        {
            "run_name": run_name,
            "entity": entity,
            "file_time": DAY[day],
            "line_no": line_no,
            "value": value,
        }
        for (run_name, entity, day), values in files.items()
        for line_no, value in enumerate(values, 1)
    ]
    assert_rows_equal(
        report("resent_files", csv_lines=lines).drop("entity"),
        [
            ("z first", 3, "z first", False),
            ("reordered", 3, "z first", True),
            ("fewer", 2, "fewer", False),
            ("other counts", 3, "other counts", False),
            ("tie a", 3, "tie a", False),
            ("tie b", 3, "tie a", True),
        ],
    )


def test_ingest_backlog(report):
    paths = [
        "patients/read.csv",
        "patients/new.csv",
        "patients/new.CSV",
        "payers/new.csv",
    ]
    listing = [
        {"file_path": f"landing/{path}", "modified_at": DAY[1] + timedelta(seconds=0.5)}
        for path in paths
    ]
    ingested_rows = [
        row("landing/patients/read.csv", ingested=DAY[day]) for day in (3, 2)
    ]
    result = report(
        "ingest_backlog",
        file_listing=listing,
        patients=[*ingested_rows, row("expired.csv"), row(None)],
    )
    assert_rows_equal(
        result.drop("entity"),
        [
            ("landing/patients/read.csv", "ingested", 2, 86_399),
            ("landing/patients/new.csv", "waiting", 0, None),
            ("expired.csv", "gone", 1, None),
        ],
    )


def test_encounter_charge_reconciliation(report):
    costs = {"near": 10.004, "far": 10.006, "nan": NAN, "uncharged": 0.0}
    transactions = [
        make_transaction(
            "near", appointment_id="near", type="CHARGE", amount="99", time=None
        ),
        *(
            make_transaction(name, appointment_id=name, type="CHARGE", amount="10")
            for name in ("near", "far", "nan", "lost")
        ),
        make_transaction("blank", appointment_id="near", type="CHARGE"),
        make_transaction(
            "other type", appointment_id="uncharged", type="charge", amount="1"
        ),
    ]
    encounters = [visit(name, total_claim_cost=cost) for name, cost in costs.items()]
    assert_rows_equal(
        report(
            "encounter_charge_reconciliation",
            encounters=encounters,
            claims_transactions=transactions,
        ),
        [
            ("near", 10.004, 2, 10, "match"),
            ("far", 10.006, 1, 10, "mismatch"),
            ("nan", "NaN", 1, 10, "mismatch"),
            ("uncharged", 0.0, 0, 0, "no_charges"),
            ("lost", None, 1, 10, "no_encounter"),
        ],
    )


def test_patient_summary(report):
    diagnoses = [
        ("e1", "1", None),
        ("e2", "1", None),
        ("e1", "2", date(2024, 1, 1)),
        ("e1", None, None),
        (None, "3", None),
    ]
    result = report(
        "patient_summary",
        patients=[
            row(patient_id=patient_id) for patient_id in ("p", "p", "idle", None)
        ],
        encounters=[
            visit("e1", encounter_start_date=DAY[9]),
            visit("e1", encounter_start_date=DAY[3]),
            visit("e2"),
        ],
        conditions=[
            visit(encounter_id, condition_code=code, condition_stop_date=stop)
            for encounter_id, code, stop in diagnoses
        ],
        medications=[visit("e1", total_cost=Decimal("-2.5")), visit(None)],
        claims_transactions=[
            make_transaction(
                "1", patient_id="p", type="CHARGE", amount="30", payments="99"
            ),
            make_transaction(
                "2", patient_id="p", type="PAYMENT", amount="99", payments="12"
            ),
            make_transaction(None, patient_id="p", type="CHARGE", amount="99"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("p", 2, DAY[3], 1, 2, Decimal("-2.5"), 30, 12),
            ("idle", 0, None, 0, 0, 0, 0, 0),
        ],
    )


def test_condition_prevalence(report):
    genders = [("a", "M"), ("a", "F"), ("b", "F"), ("c", None)]
    diagnosis_keys = [
        ("e1", "a"),
        ("e2", "a"),
        (None, "b"),
        ("e3", "c"),
        ("e4", "unknown"),
    ]
    result = report(
        "condition_prevalence",
        patients=[
            row(patient_id=patient_id, gender=gender) for patient_id, gender in genders
        ],
        conditions=[
            *(visit(*key, condition_code="1") for key in diagnosis_keys),
            visit("e5", "b"),
        ],
    )
    assert_rows_equal(
        result, [(None, "1", "F", 1, 2, 0.5), (None, "1", None, 1, 1, 1.0)]
    )


def test_learned_amount_bounds(report):
    def make_charge(code: str | None, amount: str, ingested=at("2024-10-01")) -> dict:
        return make_transaction(
            "t", type="CHARGE", procedure_code=code, amount=amount, ingested=ingested
        )

    new_charges = [
        make_charge("common", "45"),
        make_charge("common", "45.01"),
        make_charge("rare", "-30"),
        make_charge(None, "-30.01"),
    ]
    baseline_charges = [
        *(make_charge("common", str(amount), DAY[1]) for amount in range(1, 21)),
        *[make_charge("rare", "100", DAY[1])] * 4,
    ]
    assert_rows_equal(
        report(
            "learned_amount_bounds", claims_transactions=new_charges + baseline_charges
        ).drop("procedure_code", "amount"),
        [
            (0, -25, 45, False),
            (1, -25, 45, True),
            (2, -30, 54, False),
            (3, -30, 54, True),
        ],
    )


def test_changes_by_update(report):
    first_batch = [visit(name, time=DAY[2], ingested=DAY[3]) for name in "aabc"]
    second_batch = [
        visit("a", time=DAY[4], ingested=DAY[5], description="corrected"),
        visit("b", time=DAY[4], ingested=DAY[5]),
        visit("c", time=DAY[1], ingested=DAY[5], description="late"),
        visit("d", None, time=DAY[4], ingested=DAY[5]),
    ]
    assert_rows_equal(
        report("changes_by_update", encounters=first_batch + second_batch),
        [(DAY[3], 3, 0, 0, 0), (DAY[5], 0, 1, 1, 1)],
    )


def test_double_postings(report):
    transactions = [
        *(
            make_transaction(name, charge_id=1, payments="5")
            for name in ("b", "a", "a", "c", "corrected")
        ),
        make_transaction("corrected", charge_id=1, payments="6"),
        *(
            make_transaction(name, payments="5")
            for name in ("no balance", "no balance either")
        ),
    ]
    result = report("double_postings", claims_transactions=transactions)
    assert_rows_equal(
        result.select("claims_transaction_id", "original_id", "overstated"),
        [("b", "a", 5), ("c", "a", 5)],
    )


def test_fault_coverage(report):
    encounters = [
        visit("e", total_claim_cost=cost, payer_coverage=coverage)
        for cost, coverage in ((1, 1), (1, 0), (0, 1))
    ]
    result = report(
        "fault_coverage",
        encounters=encounters,
        medications=[row(total_cost=Decimal(1))],
    )
    assert_rows_equal(
        result.filter("exposed_rows > 0"),
        [
            ("encounters", "patient_id", "null", 2, 2, 0, 0),
            ("encounters", "payer_coverage", "negative", 1, 0, 0, 1),
            ("medications", "total_cost", "negative", 1, 0, 1, 0),
        ],
    )


def test_rule_suggestions(report):
    valid_row = visit("e", system="S", condition_code="1", code_description="d")
    overrides = [
        {"system": "S "},
        {"patient_id": None, "condition_code": None},
        *[{"code_description": None}] * 2,
    ]
    conditions = [valid_row | override for override in overrides] + [valid_row] * 6
    assert_rows_equal(
        report("rule_suggestions", conditions=conditions),
        [("conditions", "system_padded", "`system` = trim(`system`)", True, 10, 1, 1)],
    )


def test_encounters_patient_as_of(report):
    patients = [
        row(patient_id="p", city="first", zip="1", time=DAY[2], ingested=DAY[2]),
        row(patient_id="p", city="late and older", time=DAY[1], ingested=DAY[3]),
        row(patient_id="p", city="moved", time=DAY[4], ingested=DAY[5]),
        row(patient_id=None, city="nobody"),
    ]
    encounters = [
        *(visit("e", ingested=DAY[day]) for day in (1, 2, 4, 5)),
        visit("e", None),
    ]
    assert_rows_equal(
        report(
            "encounters_patient_as_of", patients=patients, encounters=encounters
        ).select("row_id", "status", "city", "zip"),
        [
            (0, "later", None, None),
            (1, "known", "first", "1"),
            (2, "known", "first", "1"),
            (3, "known", "moved", None),
            (4, "never", None, None),
        ],
    )
