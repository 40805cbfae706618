"""Generate small synthetic input tables with a high density of edge cases.

Each column is sampled from a small set of values, so ties, duplicates, nulls, blanks and NaN occur in
most combinations. The CSV lines and JSON documents are intentionally malformed.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.specs import STAGED_ENTITIES, bundled_spec

_CUTOFF_TIMES = [datetime(2024, month, 1, tzinfo=UTC) for month in (7, 9, 10)]
_DST_FALL_BACK_TIMES = [datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (8, 9)]
TIMESTAMPS = [
    *_CUTOFF_TIMES,
    *(time - timedelta(microseconds=1) for time in _CUTOFF_TIMES),
    *_DST_FALL_BACK_TIMES,
]
TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    " ",
    'say "a", then b',
    "back\\slash\\",
    "Zoë 明",
    "007",
    "#x",
    '"',
    "😀",
    "～",
]
PATIENT_IDS = ["", " ", "P1", *(f"p{number}" for number in range(12))]
ENCOUNTER_IDS = ["", "E1", *(f"e{number}" for number in range(60))]
RUN_NAMES = [f"2024_12_{day:02d}T02_33_20Z" for day in range(1, 7)] + [
    "2024_13_40T02_33_20Z",
    "été 50%+",
]

VALUES_BY_TYPE = {
    "string": TEXTS,
    "int64": [0, 1, -12, 2**62],
    "double": [0.0, 10.5, -10.5, 1000.0, 1000.005, 2500.25, float("nan"), float("inf")],
    "decimal128(18, 2)": [
        Decimal(text)
        for text in ("0", "10.5", "-10.5", "129.56", "1000", "9999999999999999.99")
    ],
    "date32[day]": [
        date(1969, 12, 31),
        date(2024, 2, 29),
        date(2024, 8, 31),
        date(2024, 9, 1),
    ],
    "timestamp[us, tz=UTC]": [
        *TIMESTAMPS,
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ],
}
VALUES_BY_COLUMN = {
    "patient_id": PATIENT_IDS + ["p0"] * 6,
    "encounter_id": ENCOUNTER_IDS,
    "appointment_id": ENCOUNTER_IDS[:30],
    "claims_transaction_id": [f"t{number}" for number in range(250)],
    "charge_id": list(range(90)),
    "transfer_out_id": list(range(95)),
    "type": [
        "CHARGE",
        "charge",
        "PAYMENT",
        "ADJUSTMENT",
        "TRANSFEROUT",
        "TRANSFERIN",
        "TRANSFERIN",
        "TRANSFERIN",
    ],
    "encounter_class": ["inpatient", "inpatient", " INPATIENT ", "\tinpatient", "home"],
    "procedure_code": ["1"] * 8 + ["01", ""],
    "medication_code": ["1", "01"],
    "condition_code": ["1", "01"],
    "system": ["S", "s"],
    "gender": ["F", "M", "f"],
    "payer_id": ["x", "y"],
    "ssn": [
        "000-00-0000",
        " 000-00-0000",
        "",
        " ",
        *(f"n{number}" for number in range(14)),
        " N1 ",
    ],
    "drivers": [f"n{number}" for number in range(25)],
    "passport": [f"N{number}" for number in range(25)],
}
COUNTS = [0, 3, 97, "5", "n/a", None, 1.5, True, "", [1]]
JSON_EDGE_CASES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1, {}]",
    "{}",
    '{"a": 1} junk',
    '{"a": 1}}',
    "{'a': 1}",
]


def write_edge_case_tables(output_dir: Path, like: Path, seed: int = 1) -> None:
    """Write every input table to `output_dir`, using the schema of the matching table in the `like` directory."""
    rng = random.Random(seed)

    def write_table(name: str, rows: list[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(like / f"{name}.parquet")),
            output_dir / f"{name}.parquet",
        )

    lines = []
    for entity in STAGED_ENTITIES:
        columns = list(pq.read_schema(like / f"{entity}_stage.parquet"))[3:]
        num_rows = {"patients": 60, "encounters": 200, "claims_transactions": 600}.get(
            entity, 90
        )
        records = _generate_records(rng, columns, num_rows)
        write_table(
            f"{entity}_stage",
            [
                _make_staged_row(rng, entity, row_id, record)
                for row_id, record in enumerate(records)
            ],
        )
        lines += _generate_csv_lines(rng, entity, columns)
    write_table("file_listing", _generate_file_listing(rng))
    write_table(
        "flow_events",
        _with_duplicates(rng, [_generate_event(rng, index) for index in range(250)]),
    )
    write_table(
        "api_calls",
        _with_duplicates(
            rng, [_generate_api_call(rng, call_id) for call_id in range(150)]
        ),
    )
    write_table(
        "csv_lines",
        lines
        + _generate_csv_lines(
            rng, "claims", list(to_arrow_schema(bundled_spec("claims").schema))
        ),
    )
    write_table(
        "table_specs",
        pq.read_table(like / "table_specs.parquet").to_pylist()
        + _make_edge_case_specs(),
    )


def _choice_or_null(rng: random.Random, choices: list):
    return None if rng.random() < 0.12 else rng.choice(choices)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3)


def _generate_records(
    rng: random.Random, columns: list[pa.Field], num_rows: int
) -> list[dict]:
    """Generate a mix of new records, exact duplicates and single-column updates, biased toward the first column."""
    records = []
    while len(records) < num_rows:
        new_record = {
            column.name: _choice_or_null(
                rng,
                VALUES_BY_COLUMN.get(column.name) or VALUES_BY_TYPE[str(column.type)],
            )
            for column in columns
        }
        existing_record = rng.choice(records or [new_record])
        updated_column = rng.choice([columns[0], rng.choice(columns)]).name
        records.append(
            rng.choice(
                [
                    new_record,
                    new_record,
                    existing_record,
                    {**existing_record, updated_column: new_record[updated_column]},
                ]
            )
        )
    return records


def _make_staged_row(
    rng: random.Random, entity: str, row_id: int, record: dict
) -> dict:
    metadata = {
        "file_path": _choice_or_null(
            rng,
            [f"landing/{entity}/{run}_{entity}.csv" for run in RUN_NAMES] * 3
            + [f"file{row_id}"],
        ),
        "file_size": _choice_or_null(rng, [0, 900]),
        "file_modification_time": _choice_or_null(rng, TIMESTAMPS[:5]),
    }
    return {
        "row_id": row_id,
        "file_metadata": metadata,
        "ingest_time": rng.choice(TIMESTAMPS),
        **record,
    }


def _to_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _format_field(rng: random.Random, value) -> str:
    if isinstance(value, str) or value is None:
        return value or ""
    if rng.random() < 0.05 or str(value) in ("nan", "inf"):
        return rng.choice(["n/a", "12.5.0", "2024-02-30", " "])
    return (
        value.isoformat().replace("+00:00", "Z")
        if isinstance(value, datetime)
        else str(value)
    )


def _generate_csv_lines(
    rng: random.Random, entity: str, columns: list[pa.Field]
) -> list[dict]:
    header_names = bundled_spec(entity).header_names
    csv_rows = [
        [_format_field(rng, value) for value in record.values()]
        for record in _generate_records(rng, columns, 60)
    ]
    well_formed_rows = rng.choices(csv_rows, k=25)
    file_contents = [
        (header_names, well_formed_rows),
        ([name.upper() for name in header_names], well_formed_rows[::-1]),
        (
            [f" {name.lower()} " for name in header_names],
            [*rng.choices(csv_rows, k=20), []],
        ),
        (
            header_names,
            [
                csv_rows[0][:3],
                [],
                header_names,
                [*csv_rows[1], "extra"],
                [" "],
                *csv_rows[2:20],
            ],
        ),
        (header_names, []),
        (
            [*header_names, "Added.Name"],
            [[*row, rng.choice(TEXTS)] for row in csv_rows[20:30]] + [csv_rows[30]],
        ),
        (header_names[:-1], [row[:-1] for row in csv_rows[30:40]]),
        (header_names, [*csv_rows[40:], header_names]),
    ]
    return [
        {
            "run_name": run,
            "entity": entity,
            "line_no": line_no,
            "file_time": file_time,
            "value": _to_csv_line(row),
        }
        for run, file_time, (header, rows) in zip(
            RUN_NAMES,
            rng.choices(_CUTOFF_TIMES, k=len(RUN_NAMES)),
            file_contents,
            strict=True,
        )
        for line_no, row in enumerate([header, *rows], start=1)
    ]


def _generate_file_listing(rng: random.Random) -> list[dict]:
    paths = {
        "raw/output/csv//x.csv",
        "raw/output/csv/x.csv",
        "landing/patients/deep/x.csv",
        "landing/patients.csv",
    }
    for run in RUN_NAMES:
        edge_case_names = [
            ".csv",
            "a.b.csv",
            "patients.v2.csv",
            "A.CSV",
            "old/claims.csv",
            "data_quality_output/SUCCESS.txt",
        ]
        paths.update(
            f"raw/output/csv/{run}/{name}" for name in rng.sample(edge_case_names, 3)
        )
        paths.update(
            f"raw/output/csv/{run}/{entity}.csv"
            for entity in rng.sample(STAGED_ENTITIES, 4)
        )
        paths.update(
            f"landing/{entity}/{run}_{entity}.csv"
            for entity in rng.sample(STAGED_ENTITIES, 2)
        )
    return [
        {
            "file_path": path,
            "file_size": rng.choice([0, 5, 5]),
            "modified_at": rng.choice(TIMESTAMPS),
        }
        for path in sorted(paths)
    ]


def _fuzz_json(rng: random.Random, document: dict) -> str | None:
    """Serialize `document` to JSON, randomly dropping fields, truncating it or substituting edge-case values."""

    def drop_random_fields(value):
        if isinstance(value, dict):
            pruned = {
                key: drop_random_fields(child)
                for key, child in value.items()
                if rng.random() > 0.08
            }
            return pruned if rng.random() > 0.05 else rng.choice([None, 3, []])
        return (
            list(map(drop_random_fields, value)) if isinstance(value, list) else value
        )

    text = json.dumps(drop_random_fields(document), ensure_ascii=rng.random() < 0.5)
    return rng.choice([text] * 8 + [text[:-2], rng.choice(JSON_EDGE_CASES)])


def _generate_event(rng: random.Random, index: int) -> dict:
    expectations = [
        {
            "name": rng.choice(["r", "R", "r", 5]),
            "dataset": _choice_or_null(rng, ["d", "é"]),
            "passed_records": rng.choice(COUNTS),
            "failed_records": rng.choice(COUNTS),
        }
        for _ in range(rng.randrange(3))
    ]
    details = {
        "flow_progress": {
            "status": _choice_or_null(rng, ["RUNNING", "FAILED", ""]),
            "Status": "ignored",
            "metrics": {
                "num_output_records": rng.choice(COUNTS),
                "backlog_bytes": rng.choice(COUNTS),
            },
            "data_quality": {
                "dropped_records": rng.choice(COUNTS),
                "expectations": expectations + expectations[:1],
            },
            "error": {"message": rng.choice(TEXTS)},
        },
        "create_update": {
            "cause": rng.choice(TEXTS),
            "full_refresh": _choice_or_null(rng, [True, False, "n/a"]),
        },
    }
    return {
        "event_id": f"{rng.choice(TEXTS)}{index}",
        "event_time": rng.choice(TIMESTAMPS) + timedelta(days=rng.choice([0, 1, 6, 7])),
        "update_id": _choice_or_null(rng, ["u1", "u2", "U1"]),
        "flow_name": _choice_or_null(rng, ["f", "g", ""]),
        "event_type": rng.choice(
            ["flow_progress"] * 6 + ["FLOW_PROGRESS", "create_update"]
        ),
        "message": _choice_or_null(rng, TEXTS),
        "details": _fuzz_json(rng, details),
    }


def _generate_api_call(rng: random.Random, call_id: int) -> dict:
    properties = {
        "spark.internal.streaming_table.internal_catalog": _choice_or_null(rng, TEXTS),
        "spark.internal.streaming_table.internal_schema": _choice_or_null(
            rng, ["s", 7]
        ),
        **{
            name: _choice_or_null(rng, [1, "x", {"b": [None], "a": "é"}])
            for name in rng.sample(TEXTS, 4)
        },
    }
    response = {
        "full_name": _choice_or_null(rng, [*TEXTS, 7]),
        "properties": rng.choice(
            [properties] * 5 + [["x", None, {"b": 1, "a": 2}], "text", {}]
        ),
    }
    parameter_lists = [[], [None], ["x"], ["a.b.c"], ["", None, "é&x"]]
    return {
        "call_id": call_id,
        "called_at": rng.choice(TIMESTAMPS),
        "caller": _choice_or_null(rng, ["A.b@c.example", "a.b", "a.b@c@d", "@c", ""]),
        "http_method": _choice_or_null(rng, ["GET", "GET", "get"]),
        "endpoint": _choice_or_null(rng, ["/2.1/catalog", ""]),
        "resource": _choice_or_null(rng, ["tables", "tables", "Tables"]),
        "path_parameters": _choice_or_null(rng, parameter_lists),
        "query_parameters": _choice_or_null(rng, parameter_lists),
        "body": _fuzz_json(
            rng, {"z": None, "a": {"y": rng.choice(TEXTS), "b": [1, None]}}
        ),
        "response": _fuzz_json(rng, response),
    }


def _make_edge_case_specs() -> list[dict]:
    documents = [
        '{"Name": "x", "pkeys": ["a", 1], "ddl": 5}',
        '[{"name": "listed"}]',
        "",
        '{"name": "a\\u00e9"} junk',
    ]
    return [
        {"spec_path": f"specs/odd one/{index}.json", "spec_json": text}
        for index, text in enumerate(documents)
    ]
