"""Generic, entity-agnostic DataFrame transformations."""
