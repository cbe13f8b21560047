"""Input table schemas and the columns that reference tree nodes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from termgrove.errors import SchemaError

CONCEPT = "concept"
RELATIONSHIP = "concept_relationship"
TREE = "concept_tree"
QUERY_DEPENDENCY = "query_concept_dependency"
CONSTRAINT = "concept_constraint"
TOKEN_INDEX = "concept_tokenized_index"
WORD_INDEX = "concept_forward_index"
FACTS = "condition_occurrence"
IMPORT_REQUEST = "import_request"
DELETE_REQUEST = "delete_request"

# A "guid" is a string normalized to lowercase for comparison, output and storage.
COLUMNS = {
    CONCEPT: {
        "concept_id": "bigint",
        "concept_name": "string",
        "concept_code": "string",
        "domain_id": "string",
        "concept_class_id": "string",
        "vocabulary_id": "string",
        "valid_start_date": "date",
        "valid_end_date": "date",
        "invalid_reason": "string",
    },
    RELATIONSHIP: {
        "concept_id_1": "bigint",
        "concept_id_2": "bigint",
        "relationship_id": "string",
        "valid_start_date": "date",
        "valid_end_date": "date",
        "invalid_reason": "string",
    },
    TREE: {
        "id": "guid",
        "parent_id": "guid",
        "root_id": "guid",
        "external_id": "string",
        "external_parent_id": "string",
        "is_parent": "boolean",
        "sql_set_id": "bigint",
        "sql_set_where": "string",
        "ui_display_name": "string",
        "ui_display_text": "string",
        "add_datetime": "timestamp_ntz",
        "content_last_update_datetime": "timestamp_ntz",
    },
    "panel_filter": {
        "row_key": "bigint",
        "concept_id": "guid",
        "is_inclusion": "boolean",
        "ui_display_text": "string",
    },
    QUERY_DEPENDENCY: {"row_key": "bigint", "query_id": "bigint", "depends_on": "guid"},
    CONSTRAINT: {
        "row_key": "bigint",
        "concept_id": "guid",
        "constraint_type": "string",
        "constraint_value": "string",
    },
    "concept_specialization_group": {
        "row_key": "bigint",
        "concept_id": "guid",
        "specialization_group_id": "bigint",
        "display_order": "int",
    },
    TOKEN_INDEX: {
        "row_key": "bigint",
        "concept_id": "guid",
        "json_tokens": "string",
        "updated_at": "timestamp_ntz",
    },
    WORD_INDEX: {
        "row_key": "bigint",
        "concept_id": "guid",
        "root_id": "guid",
        "word": "string",
    },
    FACTS: {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_source_concept_id": "bigint",
        "condition_start_datetime": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    IMPORT_REQUEST: {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "target_id": "guid",
        "display_prefix": "string",
        "root_concept_id": "bigint",
        "concept_id_column": "string",
        "batch_size": "int",
        "domains": "string",
        "classes": "string",
    },
    DELETE_REQUEST: {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "node_id": "guid",
    },
}

# Fact table columns that contain a concept id and can therefore be used in a predicate.
FACT_CONCEPT_COLUMNS = ("condition_concept_id", "condition_source_concept_id")


class NodeReference(NamedTuple):
    """A table column that contains node ids."""

    table: str
    column: str


# Foreign key to the owning node for each of the six dependent tables.
OWNER_REFERENCES = (
    NodeReference("panel_filter", "concept_id"),
    NodeReference(QUERY_DEPENDENCY, "depends_on"),
    NodeReference(CONSTRAINT, "concept_id"),
    NodeReference("concept_specialization_group", "concept_id"),
    NodeReference(TOKEN_INDEX, "concept_id"),
    NodeReference(WORD_INDEX, "concept_id"),
)
WORD_ROOT_REFERENCE = NodeReference(WORD_INDEX, "root_id")
DEPENDENT_REFERENCES = (*OWNER_REFERENCES, WORD_ROOT_REFERENCE)

# Deleting a node cascades to every row that references it in one of these columns.
CASCADE_RULES = (NodeReference(TREE, "id"), *DEPENDENT_REFERENCES)

DEPENDENT_TABLES = tuple(reference.table for reference in OWNER_REFERENCES)
CATALOG_TABLES = (TREE, *DEPENDENT_TABLES)
SEARCH_INDEXES = (TOKEN_INDEX, WORD_INDEX)

# The tree and its dependent tables, keyed by table name.
Catalog = dict[str, DataFrame]


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a Spark DDL string."""
    return ", ".join(
        f"{name} {dtype.replace('guid', 'string')}"
        for name, dtype in COLUMNS[table].items()
    )


def get_guid_columns(table: str) -> list[str]:
    """Return the names of the table's GUID (node id) columns."""
    return [name for name, dtype in COLUMNS[table].items() if dtype == "guid"]


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the declared schema and lowercase its GUIDs. Extra columns pass through."""
    schema = COLUMNS[table]
    input_columns = {name.lower(): name for name in df.columns}
    missing_columns = [name for name in schema if name not in input_columns]
    if missing_columns:
        raise SchemaError(
            f"table {table} lacks the columns {', '.join(missing_columns)}"
        )
    cast_exprs = [
        (
            f"lower(CAST({name} AS string)) AS {name}"
            if dtype == "guid"
            else f"CAST({name} AS {dtype}) AS {name}"
        )
        for name, dtype in schema.items()
    ]
    extra_columns = [
        "`" + name.replace("`", "``") + "`"
        for key, name in input_columns.items()
        if key not in schema
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
