"""Parse table specs from JSON documents.

A positional spec has `ddl.schema` and lists its rules under `expectations`. A header-based spec has
`as_select` and `ddl.specification`, which declares rules inline as `CONSTRAINT name EXPECT (...)`.
Spark parses types and expressions; this module only extracts the clauses Spark does not support.
"""

import json
import re
from collections.abc import Iterable, Mapping
from functools import cache
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

from wardlake.functions.columns import any_of
from wardlake.functions.provenance import STAGED_PROVENANCE_SCHEMA
from wardlake.operators.expectations import Action, Rule
from wardlake.specs.table_spec import SpecError, TableSpec, repeated

STAGED_ENTITIES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "claims_transactions",
)

_KEEPS_HISTORY = {"SCD TYPE 1": False, "SCD TYPE 2": True}

_STRING_PATTERN = r"'(?:[^'\\]|\\.)*'"
_QUOTED_PATTERN = rf"""{_STRING_PATTERN}|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_CONSTRAINT_PATTERN = re.compile(
    r"CONSTRAINT\s+(\w+)\s+EXPECT\s*\((.*)\)(?:\s*ON\s+VIOLATION\s+(DROP|FAIL)\s+(?:ROW|UPDATE))?",
    re.I | re.S,
)
_ALIAS_PATTERN = re.compile(r"(.*\S)\s+AS\s+`?(\w+)`?", re.I | re.S)


def parse_spec(document: str | Mapping) -> TableSpec:
    """Parse a positional or header-based spec, raising a descriptive `SpecError` if it is invalid."""
    try:
        spec = _build_spec(
            json.loads(document) if isinstance(document, str) else document
        )
        _resolve_expressions(spec)
    except SpecError:
        raise
    except KeyError as error:
        raise SpecError(f"A spec lacks {error}.") from error
    except (ValueError, TypeError, AttributeError, AnalysisException) as error:
        raise SpecError(f"A spec is malformed: {error}") from error
    return spec


def parse_specs(documents: Iterable[str | Mapping | TableSpec]) -> list[TableSpec]:
    """Parse all documents up front so that an invalid spec fails the job before any data is read."""
    specs = [
        document if isinstance(document, TableSpec) else parse_spec(document)
        for document in documents
    ]
    if duplicate_names := repeated(spec.name for spec in specs):
        raise SpecError(f"There is more than one spec for {duplicate_names}.")
    return specs


def read_bundled_document(name: str) -> str:
    """Return the JSON text of a bundled spec. `name` is a staged entity or `encounters_by_header`."""
    return (
        resources.files(__package__)
        .joinpath("bundled", f"{name}.json")
        .read_text("utf-8")
    )


@cache
def bundled_spec(name: str) -> TableSpec:
    return parse_spec(read_bundled_document(name))


def _build_spec(document: Mapping) -> TableSpec:
    ddl, keys = document["ddl"], document["pkeys"]
    scd_type = " ".join(document["stored_as"].upper().split())
    if scd_type not in _KEEPS_HISTORY:
        raise SpecError(
            f"Spec {document['name']!r} is stored as {scd_type!r}; use one of {list(_KEEPS_HISTORY)}."
        )
    schema, inline_rules = _parse_columns_and_rules(
        ddl["specification" if "as_select" in document else "schema"]
    )
    sources = _parse_column_sources(document.get("as_select") or "")
    source_to_column = {source.upper(): column for column, source in sources.items()}
    comment, properties = _parse_clauses(ddl.get("clauses") or {})
    not_null = [
        *(column.name for column in schema if not column.nullable),
        *(ddl.get("not_null") or ()),
    ]
    return TableSpec(
        name=document["name"] or "",
        schema=schema.toNullable(),
        keys=tuple(source_to_column.get(key.upper(), key) for key in _parse_list(keys)),
        rules=(*inline_rules, *_parse_expectations(document.get("expectations") or {})),
        not_null=tuple(dict.fromkeys(not_null)),
        header=document.get("header"),
        sources=tuple(sources[name] for name in schema.names) if sources else (),
        sequence_by=document["sequence_by"],
        keep_history=_KEEPS_HISTORY[scd_type],
        comment=comment,
        properties=properties,
    )


def _parse_list(text: str | list[str]) -> list[str]:
    """Split a SQL list on commas outside quotes and parentheses. A JSON list is returned unchanged."""
    if isinstance(text, list):
        return text
    items, depth = [""], 0
    for token in re.findall(rf"{_QUOTED_PATTERN}|.", text, re.S):
        depth += (token == "(") - (token == ")")
        if token == "," and not depth:
            items.append("")
        else:
            items[-1] += token
    return [item.strip() for item in items if item.strip()]


def _parse_columns_and_rules(ddl: str | list[str]) -> tuple[StructType, list[Rule]]:
    columns, rules = [], []
    for item in _parse_list(ddl):
        if match := _CONSTRAINT_PATTERN.fullmatch(item):
            rules.append(Rule(match[1], match[2], Action((match[3] or "warn").lower())))
        else:
            columns.append(item)
    # Primary keys come from `pkeys`, and Spark would parse a bare NUMERIC with a scale of 0.
    schema_ddl = ", ".join(columns)
    for pattern, replacement in (
        (r"PRIMARY\s+KEY", ""),
        (r"(?<=\w\s)NUMERIC(?!\s*\()", "DECIMAL(28,8)"),
    ):
        schema_ddl = re.sub(
            rf"({_QUOTED_PATTERN})|\b{pattern}\b",
            lambda match, repl=replacement: match[1] or repl,
            schema_ddl,
            flags=re.I,
        )
    return StructType.fromDDL(schema_ddl), rules


def _parse_column_sources(as_select: str | list[str]) -> dict[str, str]:
    pairs = (
        match.groups() if (match := _ALIAS_PATTERN.fullmatch(item)) else (item, item)
        for item in _parse_list(as_select)
    )
    return {column: source for source, column in pairs}


def _parse_expectations(expectations: Mapping) -> list[Rule]:
    return [
        Rule(rule["description"], rule["constraint"], action, bool(rule.get("null_ok")))
        for action in Action
        for rule in (
            *(expectations.get(action) or ()),
            *(expectations.get(f"all_{action}") or ()),
        )
    ]


def _parse_clauses(clauses: str | Mapping) -> tuple[str, dict[str, str]]:
    if not isinstance(clauses, str):
        return clauses.get("comment") or "", dict(clauses.get("table_properties") or {})
    comment = re.search(rf"\bCOMMENT\s+({_STRING_PATTERN})", clauses, re.I)
    properties = re.findall(
        rf"({_STRING_PATTERN})(?:\s*=\s*({_STRING_PATTERN}))?", clauses
    )
    return comment[1][1:-1] if comment else "", {
        key[1:-1]: value[1:-1] for key, value in properties if value
    }


def _resolve_expressions(spec: TableSpec) -> None:
    """Check that Spark can resolve the rule and `sequence_by` expressions against the staged schema."""
    null_row = lit(None).cast(StructType([*STAGED_PROVENANCE_SCHEMA, *spec.schema]))
    empty_df = SparkSession.active().range(0).select(inline(array(null_row)))
    empty_df.filter(any_of(rule.violated() for rule in spec.rules)).selectExpr(
        spec.sequence_by
    )
