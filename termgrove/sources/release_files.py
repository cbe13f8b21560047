r"""Read and write the delimited UTF-8 text files of a vocabulary release.

Each table is a file or folder named after the table, case-insensitively and with any extension, such as
``CONCEPT.csv.gz``. Each file starts with a header, and dates use the ``yyyyMMdd`` format. There are three *dialects*:

``escaped``
    One record per line. Tabs, line breaks and backslashes in a value are escaped as ``\t``, ``\n``, ``\r`` and ``\\``,
    and ``\N`` is null. The format is lossless, and large files can be split across tasks.
``plain``
    One record per line, with no escaping or quoting. An empty field is null.
``quoted``
    Follows RFC 4180: values may be double-quoted and can then span lines. An unquoted empty field is null. Each file
    is read by a single task, and all files of a table must have the same header.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from termgrove.errors import SchemaError
from termgrove.sources.files import SharedPath
from termgrove.sources.schemas import COLUMNS
from termgrove.sources.scratch import save

DIALECTS = ("escaped", "plain", "quoted")

_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
# Years outside the range 0 to 9999 have a leading sign.
_DATE_PATTERN = r"\A(\d{4}|[+-]\d{4,7})(\d\d)(\d\d)\z"
# In each task, monotonically_increasing_id() starts at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def escaped_fields(table: str) -> list[Column]:
    """Return expressions that serialize the table's declared columns in the ``escaped`` dialect."""
    fields = []
    for name, data_type in COLUMNS[table].items():
        text = F.col(name).cast("string")
        if data_type == "date":
            text = F.regexp_replace(text, r"-(\d\d)-(\d\d)$", "$1$2")
        elif data_type == "string":
            for char, escape in {"\\": "\\\\", **_ESCAPES}.items():
                text = F.replace(text, F.lit(char), F.lit(escape))
        fields.append(F.coalesce(text, F.lit(_NULL_MARKER)))
    return fields


def write_lines(table: str, lines_df: DataFrame, release_dir: str) -> None:
    """Write the single-column ``lines_df`` to a new ``<table>.tsv`` folder, with a header in every file."""
    # Prepend a null row so that even an empty table produces a file with a header.
    lines_df = (
        lines_df.sparkSession.range(0, 1, numPartitions=1)
        .selectExpr("NULL AS line")
        .union(lines_df)
    )
    header = F.when(
        F.monotonically_increasing_id() % _IDS_PER_TASK == 0, "\t".join(COLUMNS[table])
    )
    output_df = lines_df.select(F.concat_ws("\n", header, "line"))
    output_df.write.option("maxRecordsPerFile", 0).text(f"{release_dir}/{table}.tsv")


def read_records(
    spark: SparkSession,
    table: str,
    release_dir: str,
    dialect: str = "escaped",
    separator: str = "\t",
) -> DataFrame:
    """Read every record of a table with its ``status``, declared columns, source ``file`` and ``raw`` text.

    The status is ``too_few_fields`` or ``too_many_fields`` if the field count differs from the header, ``bad_value``
    for an invalid id, date or encoding, and ``ok`` otherwise. Malformed records keep only their first id column, and
    ``file`` and ``raw`` are null for valid records. Columns are matched by name, and undeclared columns are ignored.
    Missing files or columns raise ``SchemaError``.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"the dialect must be one of {', '.join(DIALECTS)}")
    folder = SharedPath(spark, release_dir)
    paths = [
        str(folder / name)
        for name in folder.names()
        if name.lower().partition(".")[0] == table
    ]
    if not paths:
        raise SchemaError(f"{release_dir} holds no files of table {table}")
    if dialect == "quoted":
        records_df = _read_quoted_records(spark, table, paths, separator)
    else:
        records_df = _read_line_records(
            spark, table, paths, separator, dialect == "escaped"
        )
    status = (
        F.when(F.col("surplus") < 0, "too_few_fields")
        .when(F.col("surplus") > 0, "too_many_fields")
        .when(F.col("invalid"), "bad_value")
        .otherwise("ok")
    )
    is_valid, (id_column, *other_columns) = F.col("status") == "ok", COLUMNS[table]
    return records_df.withColumn("status", status).select(
        "status",
        id_column,
        *(F.when(is_valid, F.col(name)).alias(name) for name in other_columns),
        *(
            F.when(~is_valid, F.make_valid_utf8(name)).alias(name)
            for name in ("file", "raw")
        ),
    )


def _read_line_records(
    spark: SparkSession, table: str, paths: list[str], separator: str, escaped: bool
) -> DataFrame:
    """Parse one record per line. Spark's CSV reader is avoided because it silently drops whitespace-only lines."""
    columns = COLUMNS[table]
    separator_pattern = re.escape(separator)
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "value AS raw",
    )
    first_block_by_file = (
        lines_df.filter("start = 0")
        .withColumn("serial", F.monotonically_increasing_id())
        .groupBy("file")
    )
    header_names = F.transform(
        F.split(F.lower("header"), separator_pattern), lambda name: F.trim(name)
    )
    headers = save(
        first_block_by_file.agg(F.min_by("raw", "serial").alias("header")).withColumn(
            "names", header_names
        )
    )
    if invalid_header := headers.rows.filter(
        F.size(F.array_except(F.lit(list(columns)), "names")) > 0
    ).first():
        _require_columns(table, invalid_header.file, invalid_header.names)

    column_positions = (
        F.array_position("names", name).cast("int").alias(name) for name in columns
    )
    file_layouts = headers.view(
        headers.rows.select(
            "file", "header", F.size("names").alias("width"), *column_positions
        )
    )
    split_df = (
        lines_df.join(file_layouts.lookup, "file")
        .filter("raw <> header")
        .withColumn("fields", F.split("raw", separator_pattern))
    )
    raw_values_df = split_df.withColumns(
        {name: F.try_element_at("fields", name) for name in columns}
    )
    raw_values_df = raw_values_df.withColumns(
        {
            name: F.nullif(name, F.lit(_NULL_MARKER if escaped else ""))
            for name in columns
        }
    )
    parsed_values = {
        name: _parse_value(F.col(name), data_type, escaped)
        for name, data_type in columns.items()
    }
    parse_failures = (
        F.isnotnull(name) & parsed_values[name].isNull()
        for name, data_type in columns.items()
        if data_type != "string"
    )
    is_invalid = F.array_contains(
        F.array(~F.is_valid_utf8("raw"), *parse_failures), True
    )
    return raw_values_df.withColumns(
        {
            **parsed_values,
            "surplus": F.size("fields") - F.col("width"),
            "invalid": is_invalid,
        }
    )


def _parse_value(text: Column, data_type: str, escaped: bool) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if data_type == "date":
        return F.when(
            text.rlike(_DATE_PATTERN),
            F.regexp_replace(text, _DATE_PATTERN, "$1-$2-$3").try_cast(data_type),
        )
    if data_type != "string":
        return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))
    if not escaped:
        return text
    unescaped = F.array_join(F.transform(F.split(text, r"\\\\"), _unescape), "\\")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _unescape(stretch: Column) -> Column:
    for char, escape in _ESCAPES.items():
        stretch = F.replace(stretch, F.lit(escape), F.lit(char))
    return stretch


def _read_quoted_records(
    spark: SparkSession, table: str, paths: list[str], separator: str
) -> DataFrame:
    """Parse quoted files with Spark's CSV reader, keeping the raw text of records that do not match the schema."""
    reader = spark.read.options(
        sep=separator,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # Use a Unicode noncharacter as the null marker so that quoted empty strings are not read as null.
        nullValue=chr(0xFFFF),
        dateFormat="yyyyMMdd",
        enableDateTimeParsingFallback=False,
        columnNameOfCorruptRecord="_raw",
        recursiveFileLookup=True,
    )
    columns = COLUMNS[table]
    header_names = [name.lower() for name in reader.csv(paths).columns]
    _require_columns(table, paths[0], header_names)
    fields = [
        StructField(name, DataType.fromDDL(columns.get(name, "string")))
        for name in header_names
    ]
    df = reader.schema(StructType([*fields, StructField("_raw", StringType())])).csv(
        paths
    )
    # The CSV reader only validates the requested columns, so materialize all of them before column pruning.
    df = save(df.withColumn("_file", F.col("_metadata.file_path"))).rows
    df = df.selectExpr(
        *columns, "_file AS file", "_raw AS raw", "_raw IS NOT NULL AS invalid"
    )
    field_count = F.size(
        F.split(F.regexp_replace("raw", '"[^"]*"', ""), re.escape(separator))
    )
    return df.withColumn(
        "surplus", F.when(F.col("invalid"), field_count - len(header_names))
    )


def _require_columns(table: str, file_path: str, header_names: Collection[str]) -> None:
    if missing_columns := [name for name in COLUMNS[table] if name not in header_names]:
        raise SchemaError(
            f"the header of {file_path} lacks the columns {', '.join(missing_columns)}"
        )
