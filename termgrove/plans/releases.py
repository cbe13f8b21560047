"""Jobs that export and load vocabulary release files. See ``sources.release_files`` for the file format."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.operators.frames import union_all
from termgrove.sources.release_files import escaped_fields, read_records, write_lines
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP, get_schema_ddl
from termgrove.sources.scratch import run_concurrently
from termgrove.sources.store import StoredTable
from termgrove.sources.workspace import Workspace, name_quarantine_tables

log = logging.getLogger(__name__)

RELEASE_TABLES = (CONCEPT, RELATIONSHIP)

_OUTPUT_COLUMNS = (
    *(
        "table_name",
        "status",
        "concept_id",
        "concept_name",
        "concept_code",
        "domain_id",
        "concept_class_id",
    ),
    *(
        "vocabulary_id",
        "concept_id_2",
        "relationship_id",
        "valid_start_date",
        "valid_end_date",
        "invalid_reason",
    ),
)


def export_release(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    release_dir: str,
) -> DataFrame:
    """Export the vocabulary as lossless TSV files and return the records read back from them."""
    for table, df in zip(
        RELEASE_TABLES, Workspace(spark, data_dir, store_dir).tables(*RELEASE_TABLES)
    ):
        write_lines(
            table, df.select(F.concat_ws("\t", *escaped_fields(table))), release_dir
        )
    return _union_records(
        (table, read_records(spark, table, release_dir)) for table in RELEASE_TABLES
    )


def load_release(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    dialect: str = "escaped",
    separator: str = "\t",
    max_broken_share: float = 1.0,
) -> DataFrame:
    """Load the release files in ``data_dir`` as the store's vocabulary and return every record with its ``status``.

    Valid records replace ``concept`` and ``concept_relationship`` for all later jobs on the store. Malformed records
    replace ``<table>_quarantine`` and include their ``raw`` text and source ``file``. All four tables are committed as
    one version, whose ``last release`` note holds the read, loaded and quarantined record counts. Nothing is published
    if a header is missing a column or a table's fraction of malformed records exceeds ``max_broken_share``.
    ``dialect`` is ``escaped``, ``plain`` or ``quoted``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    store = workspace.store

    def stage_table(table: str) -> list[StoredTable]:
        """Write valid and malformed records to separate partitions in one pass. Return each with its own schema."""
        records_df = read_records(spark, table, data_dir, dialect, separator)
        partitions = store.partitions(
            store.write(
                table,
                records_df.selectExpr("*", "status = 'ok' AS ok"),
                partition_by="ok",
            )
        )
        schemas = {
            "true": get_schema_ddl(table),
            "false": f"{records_df.columns[1]} bigint, status string, file string, raw string",
        }
        return [
            StoredTable(schema, partitions[ok].folders if ok in partitions else [])
            for ok, schema in schemas.items()
        ]

    staged_tables = run_concurrently(
        spark, *(partial(stage_table, table) for table in RELEASE_TABLES)
    )
    valid_tables, malformed_tables = (
        dict(zip(RELEASE_TABLES, tables)) for tables in zip(*staged_tables)
    )
    report, records = {}, []
    for table in RELEASE_TABLES:
        record_dfs = [
            store.read(valid_tables[table]).withColumn("status", F.lit("ok")),
            store.read(malformed_tables[table]),
        ]
        valid_count, malformed_count = (df.count() for df in record_dfs)
        if malformed_count > max_broken_share * (valid_count + malformed_count):
            raise TermgroveError(
                f"{malformed_count} of the {valid_count + malformed_count} records of {table} are broken"
            )
        report[table] = {
            "read": valid_count + malformed_count,
            "loaded": valid_count,
            "set_aside": malformed_count,
        }
        log.info(
            "%s: %d records read, %d loaded, %d set aside",
            table,
            *report[table].values(),
        )
        records += [(table, df) for df in record_dfs]
    workspace.commit(
        valid_tables | name_quarantine_tables(malformed_tables),
        notes={"last release": report},
    )
    return _union_records(records)


def _union_records(records: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    tagged_dfs = (df.withColumn("table_name", F.lit(table)) for table, df in records)
    return union_all(
        df.withColumnRenamed("concept_id_1", "concept_id") for df in tagged_dfs
    ).select(*_OUTPUT_COLUMNS)
