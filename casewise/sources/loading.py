"""Loading the raw exports into typed-at-the-boundary catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.config import NULL_TOKENS
from casewise.session import store_table
from casewise.sources.quoted_csv import read_quoted_csv
from casewise.sources.tables import EXPORT_TABLES, apply_load_rule, conform, declared_schema, read_raw


def _sum_columns(cols: list) -> F.Column:
    return reduce(lambda a, b: a + b, cols) if cols else F.lit(0)


def load_statistics(raw: DataFrame, table: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row: rows, columns, cells the load rule turns into NULL, NULL cells after loading."""
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    token_flags = [F.when(F.col(c).isin(*tokens), 1).otherwise(0) for c in text]
    null_flags = [F.when(F.col(c).isNull() | F.col(c).isin(*tokens), 1).otherwise(0) for c in raw.columns if c in text] + [
        F.when(F.col(c).isNull(), 1).otherwise(0) for c in raw.columns if c not in text
    ]
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(_sum_columns(token_flags)).cast("bigint").alias("token_cells"),
        F.sum(_sum_columns(null_flags)).cast("bigint").alias("null_cells"),
    ).select(
        F.lit(table).alias("table_name"),
        "row_count",
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.coalesce("token_cells", F.lit(0)).cast("bigint").alias("token_cells"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
    )


def load_exports(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = EXPORT_TABLES
) -> dict[str, DataFrame]:
    """Load each export with its declared text schema and store it under its own name."""
    return {t: store_table(apply_load_rule(read_raw(spark, source_dir, t)), t) for t in tables}


def load_case_exports(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = EXPORT_TABLES) -> DataFrame:
    """Load every export (replacing old copies) and report rows, columns and NULL cells per table."""
    load_exports(spark, source_dir, tables)
    stats = [load_statistics(read_raw(spark, source_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, stats)


def read_raw_csv(spark: SparkSession, path: str, table: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A quoted, comma-separated export with a header, every declared column as text, load rule applied.

    The header must name every declared column, in any case and order; other columns are
    ignored. Values may hold line breaks; many tasks read a large file all the same.
    """
    return apply_load_rule(conform(read_quoted_csv(spark, path, encoding), declared_schema(table), table))


def load_directory(spark: SparkSession, directory: str, tables: tuple[str, ...] = EXPORT_TABLES) -> dict[str, DataFrame]:
    """Load ``<table>.csv`` for each table in ``directory`` and store it under its own name."""
    import os

    return {t: store_table(read_raw_csv(spark, os.path.join(directory, f"{t}.csv"), t), t) for t in tables}
