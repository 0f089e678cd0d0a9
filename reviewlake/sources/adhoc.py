"""Profiling, ad-hoc SQL and export over the review tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and column list of each named table, one row per table."""
    out = None
    for name, df in tables.items():
        row = df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(", ".join(df.columns)).alias("columns"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None,
            default_limit: int | None = 50) -> DataFrame:
    """Run one query over the named tables, capped at ``default_limit`` rows
    when the query sets no limit of its own.

    The text is first analysed wrapped as a subquery, which only a query
    can pass; commands such as DROP or INSERT are refused before anything
    runs. This catches mistakes; it is not a security boundary.
    """
    if tables:
        register_views(tables)
    body = sql.strip().rstrip(";").strip()
    query = spark.sql(f"SELECT * FROM ({body}) AS q")
    if default_limit is None or re.search(r"\bLIMIT\b", body, flags=re.IGNORECASE):
        return query
    return query.limit(default_limit)


def export_result(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a result to a new folder as CSV with a header or as JSON lines.
    Each task writes its own part; nothing is gathered on one machine."""
    if fmt == "csv":
        df.write.option("header", "true").csv(path)
    elif fmt == "json":
        df.write.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path
