"""Tests for spec parsing, validation and lookup."""

import json

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, write_file
from wardlake.operators.expectations import Action, Rule
from wardlake.specs import SpecError, bundled_spec, parse_spec, parse_specs
from wardlake.specs.documents import read_bundled_document
from wardlake.specs.stored import find_spec, load_specifications, get_spec_value

pytestmark = pytest.mark.usefixtures("spark")


def make_patients_spec(**overrides) -> dict:
    return json.loads(read_bundled_document("patients")) | overrides


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"pkeys": ["onset"]}, "onset"),
        ({"pkeys": []}, "no key"),
        ({"name": "../up"}, "identifier"),
        ({"sequence_by": "nowhere"}, "nowhere"),
        ({"stored_as": "SCD TYPE 9"}, "SCD TYPE 9"),
        ({"ddl": {}}, "schema"),
        ({"ddl": {"schema": "patient_id STRUNG"}}, "STRUNG"),
        ({"ddl": {"schema": "patient_id STRING, ingest_time DATE"}}, "reserved"),
        (
            {
                "expectations": {
                    "drop": [{"description": "r", "constraint": "height > 0"}]
                }
            },
            "height",
        ),
    ],
)
def test_invalid_spec_raises_descriptive_error(changes, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(make_patients_spec(**changes))


def test_rejects_all_draft_specs(data_dir):
    documents = pq.read_table(f"{data_dir}/table_specs.parquet").to_pylist()
    drafts = [
        row["spec_json"] for row in documents if row["spec_path"].startswith("drafts/")
    ]
    assert drafts
    for draft in drafts:
        with pytest.raises(SpecError):
            parse_spec(draft)


def test_rejects_duplicate_specs_for_an_entity():
    with pytest.raises(SpecError, match="more than one"):
        parse_specs([make_patients_spec(), bundled_spec("patients")])


def test_parses_inline_schema_constraints_and_comments():
    schema = (
        "id STRING PRIMARY KEY NOT NULL COMMENT 'Primary Key, (a NUMERIC one).', cost NUMERIC, "
        "CONSTRAINT paid EXPECT (cost IN (1, 2)) ON VIOLATION DROP ROW"
    )
    rules = {
        "all_fail": [
            {"description": "named", "constraint": "id != ''", "null_ok": True}
        ]
    }
    clauses = "COMMENT 'Costs, in full.' TBLPROPERTIES ('quality' = 'bronze', 'owner' = 'ward')"
    spec = parse_spec(
        make_patients_spec(
            ddl={"schema": schema, "clauses": clauses}, pkeys="id", expectations=rules
        )
    )
    assert spec.schema.simpleString() == "struct<id:string,cost:decimal(28,8)>"
    assert spec.schema["id"].metadata["comment"] == "Primary Key, (a NUMERIC one)."
    assert (spec.keys, spec.not_null) == (("id",), ("id",))
    assert spec.rules == (
        Rule("paid", "cost IN (1, 2)", Action.DROP),
        Rule("named", "id != ''", Action.FAIL, True),
    )
    assert (spec.comment, spec.properties) == (
        "Costs, in full.",
        {"quality": "bronze", "owner": "ward"},
    )


def test_spec_table_is_overwritten_and_supports_lookup_by_name(lake, tmp_path):
    spec_dir = tmp_path / "specs"
    write_file(
        spec_dir / "encounters.json", [read_bundled_document("encounters_by_header")]
    )
    load_specifications(lake, str(spec_dir))
    for file_stem in "ab":
        write_file(spec_dir / f"{file_stem}.json", ['{"name": "twice"}'])
    assert_rows_equal(
        load_specifications(lake, str(spec_dir)).select("name"),
        [("encounters",), ("twice",), ("twice",)],
    )
    assert find_spec(lake, "encounters") == bundled_spec("encounters_by_header")
    assert get_spec_value(lake, "encounters", "pkeys") == "ID"
    assert get_spec_value(lake, "unknown", "ddl.clauses") is None
    with pytest.raises(LookupError):
        get_spec_value(lake, "twice", "pkeys")
    with pytest.raises(SpecError, match="unknown"):
        find_spec(lake, "unknown")
