"""Provenance columns that record the source of each bronze or staged row."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _commented_field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


FILE_METADATA_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("file_name", StringType()),
        StructField("file_size", LongType()),
        StructField("file_block_start", LongType()),
        StructField("file_block_length", LongType()),
        StructField("file_modification_time", TimestampType()),
    ]
)

FILE_PATH = "file_metadata.file_path"
FILE_TIME = "file_metadata.file_modification_time"
ROW_ID = "row_id"

STAGED_PROVENANCE_SCHEMA = StructType(
    [
        _commented_field(
            ROW_ID,
            LongType(),
            "Tells the staged rows of a table apart. Later batches have greater ids.",
        ),
        _commented_field(
            "file_metadata",
            FILE_METADATA_SCHEMA,
            "The file and block that held the line. Its time orders versions.",
        ),
        _commented_field(
            "ingest_time", TimestampType(), "When the update ran that read the file."
        ),
    ]
)
_LINE_FIELD = _commented_field(
    "value", StringType(), "One line of the file, without its line break."
)
PROVENANCE_COLUMNS = tuple(STAGED_PROVENANCE_SCHEMA.names)

# Sort keys that order the versions of a staged row from oldest to newest.
STAGED_ORDER_COLUMNS = (FILE_TIME, ROW_ID)


def entity_columns(columns: list[str]) -> list[str]:
    """Return a staged table's columns, excluding provenance columns."""
    return [name for name in columns if name not in PROVENANCE_COLUMNS]


def with_comments(
    schema: StructType, declared_schema: StructType | None = None
) -> StructType:
    """Return the schema with column comments copied by name from the provenance fields and `declared_schema`."""
    metadata_by_name = {
        field.name: field.metadata
        for field in (*STAGED_PROVENANCE_SCHEMA, _LINE_FIELD, *(declared_schema or ()))
    }
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata=metadata_by_name.get(field.name, field.metadata),
            )
            for field in schema
        ]
    )
