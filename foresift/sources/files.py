"""Strict readers and writers for CSV, JSON and Parquet.

Readers fail on a missing file, a missing column or a malformed value instead of producing nulls.
Writers never overwrite an existing path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.sources.filesystem import exists

Columns = Mapping[str, str]

# Whether any CSV field contains a line break (true or false). If unset, an extra scan of the file detects it.
MULTILINE_CSV_SETTING = "spark.foresift.multilineCsv"

# Matches blank header cells and the placeholder names that Spark or an earlier pandas export gives them.
_BLANK_HEADER = re.compile(r"_c\d+|Unnamed.*|\s*")


def to_ddl(schema: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def _require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(path)


def _conform_to_schema(df: DataFrame, schema: Columns, path: str) -> DataFrame:
    """Select the columns in ``schema`` in order and cast them to their declared types."""
    actual_schema = dict(df.dtypes)
    if missing_cols := [name for name in schema if name not in actual_schema]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    if list(actual_schema.items()) == list(schema.items()):
        return df
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Return the column names from the header of a CSV file or directory."""
    _require_path(spark, path)
    return spark.read.csv(path, header=True, sep=sep, escape='"').columns


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote. If none does, the file is splittable across tasks."""
    if (configured := spark.conf.get(MULTILINE_CSV_SETTING, None)) is not None:
        return configured.lower() != "false"
    return (
        not spark.read.text(path)
        .where(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Columns | None = None,
    *,
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with a header and quoted fields. Empty fields and NaN become null; unnamed columns are dropped.

    ``schema`` maps names to types and is matched to the header by name; if omitted, types are inferred.
    Large files are split across tasks unless a field contains a line break. Pass ``multiline`` to skip detection.
    """
    header = read_csv_header(spark, path, sep)
    multiline = _has_quoted_line_breaks(spark, path) if multiline is None else multiline
    unnamed_cols = [name for name in header if _BLANK_HEADER.fullmatch(name)]
    reader = spark.read.options(
        header=True,
        sep=sep,
        escape='"',
        multiLine=multiline,
        dateFormat=date_format,
        mode="FAILFAST",
    )
    if schema is None:
        df = reader.csv(path, inferSchema=True).drop(*unnamed_cols)
    else:
        file_schema = {name: schema.get(name, "string") for name in header}
        # Spark can validate that all files in a directory have the same header only if no header cell is blank.
        df = _conform_to_schema(
            reader.csv(
                path, schema=to_ddl(file_schema), enforceSchema=bool(unnamed_cols)
            ),
            schema,
            path,
        )
    return df.withColumns(
        {
            name: F.expr(f"nanvl(`{name}`, NULL)")
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_json(
    spark: SparkSession, path: str, schema: Columns, *, multiline: bool = True
) -> DataFrame:
    """Read files that each contain one JSON array of objects, or JSON Lines if ``multiline`` is False."""
    _require_path(spark, path)
    return spark.read.json(
        path, schema=to_ddl(schema), multiLine=multiline, mode="FAILFAST"
    )


def read_table(
    spark: SparkSession, path: str, schema: Columns, *, sep: str = ","
) -> DataFrame:
    """Read a file or a directory of part files, inferring the format from its extension (Parquet by default)."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "csv":
        return read_csv(spark, path, schema, sep=sep)
    if suffix in ("json", "jsonl"):
        return read_json(spark, path, schema, multiline=suffix == "json")
    _require_path(spark, path)
    return _conform_to_schema(spark.read.parquet(path), schema, path)


def write_csv(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Write CSV files with headers to a new directory, preserving surrounding whitespace and microseconds."""
    df.write.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=True,
        sep=sep,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
