"""A validated table spec."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from wardlake.functions.provenance import FILE_TIME, PROVENANCE_COLUMNS
from wardlake.operators.expectations import Rule


class SpecError(ValueError):
    """Raised when a spec is malformed or inconsistent."""


def repeated(names: Iterable[str]) -> list[str]:
    return sorted(name for name, count in Counter(names).items() if count > 1)


@dataclass(frozen=True)
class TableSpec:
    """Configuration for parsing, validating and storing one entity.

    Fields are mapped to `schema` by position, unless `sources` provides a header name or SQL
    expression for each column. Among rows with the same `keys`, the one with the highest
    `sequence_by` is current; `keep_history` retains earlier versions (SCD Type 2).
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    not_null: tuple[str, ...] = ()
    header: str | None = None
    sources: tuple[str, ...] = ()
    sequence_by: str = FILE_TIME
    keep_history: bool = False
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def header_names(self) -> list[str]:
        """The column names expected in a file's header row."""
        return self.header.split(",") if self.header else self.schema.names

    def __post_init__(self):
        columns = self.schema.names
        unknown_columns = [
            name for name in (*self.keys, *self.not_null) if name not in columns
        ]
        conflicting_columns = repeated(
            [*(name.lower() for name in columns), *PROVENANCE_COLUMNS]
        )
        duplicate_rule_names = repeated(rule.name for rule in self.rules)
        checks = {
            "its name is not a plain identifier": not re.fullmatch(
                r"[A-Za-z]\w*", self.name
            ),
            "it has no columns": not columns,
            "it has no key": not self.keys,
            "it has no sequence_by": not self.sequence_by.strip(),
            f"columns {unknown_columns} are not in its schema": unknown_columns,
            f"column names {conflicting_columns} are repeated or reserved": conflicting_columns,
            f"rule names {duplicate_rule_names} are repeated": duplicate_rule_names,
            "it does not give one source per column": self.sources
            and len(self.sources) != len(columns),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise SpecError(f"Spec {self.name!r} is invalid: {'; '.join(errors)}.")
