"""Table specs: the configuration needed to load an entity."""

from wardlake.specs.documents import (
    STAGED_ENTITIES,
    bundled_spec,
    parse_spec,
    parse_specs,
)
from wardlake.specs.table_spec import SpecError, TableSpec

__all__ = [
    "STAGED_ENTITIES",
    "SpecError",
    "TableSpec",
    "bundled_spec",
    "parse_spec",
    "parse_specs",
]
