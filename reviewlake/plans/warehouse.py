"""Ingest jobs: read each raw export with its explicit schema, clean it and
write it as a parquet table.

Every run writes into a folder of its own (``session.new_run_dir``) and
nothing is ever appended to an existing table, so a rerun after a stop
produces complete tables and never duplicates or mixes in partial data.
A load of the whole warehouse is listed as finished once all its tables are
written; ``finished_warehouse`` opens the newest of these and no stopped one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import new_run_dir
from reviewlake.sources import ingest
from reviewlake.sources.tables import ReviewTables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a path no one has written to, and return
    the written table, which also cuts the lineage behind it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ingest(spark: SparkSession, data_dir: str, job: str, build, out_dir: str | None) -> DataFrame:
    run = new_run_dir(spark, job, out_dir)
    return write_table(build(ReviewTables(spark, data_dir)), f"{run}/{job}")


def ingest_businesses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "businesses", lambda t: ingest.clean_businesses(t.raw("business")), out_dir)


def ingest_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean reviews, with invalid rows written beside them as a quarantine."""
    t = ReviewTables(spark, data_dir)
    run = new_run_dir(spark, "reviews", out_dir)
    ingest.review_quarantine(t.raw("review")).write.parquet(f"{run}/review_quarantine")
    return write_table(t.reviews, f"{run}/reviews")


def ingest_reviewers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "reviewers", lambda t: t.reviewers.dropDuplicates(["user_id"]), out_dir)


def ingest_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "visits", lambda t: t.visits, out_dir)


def ingest_tips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "tips", lambda t: t.tips, out_dir)


def ingest_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "observations", lambda t: t.observations, out_dir)


def ingest_zip_income(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, data_dir, "zip_incomes", lambda t: t.zip_incomes, out_dir)


def load_review_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all seven clean tables and the review quarantine in one run and
    report each table's row count, read back from what was written."""
    t = ReviewTables(spark, data_dir)
    run = new_run_dir(spark, "warehouse", out_dir)
    tables = {
        "businesses": ingest.clean_businesses(t.raw("business")),
        "reviews": t.reviews,
        "reviewers": t.reviewers.dropDuplicates(["user_id"]),
        "visits": t.visits,
        "tips": t.tips,
        "observations": t.observations,
        "zip_incomes": t.zip_incomes,
    }
    ingest.review_quarantine(t.raw("review")).write.parquet(f"{run}/review_quarantine")
    counts = None
    for name, df in tables.items():
        written = write_table(df, f"{run}/{name}")
        row = written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = row if counts is None else counts.unionByName(row)
    entry = spark.range(1).select(
        F.lit(run).alias("run"), F.array(*map(F.lit, tables)).alias("tables"), F.current_timestamp().alias("finished")
    )
    entry.write.mode("append").json(finished_list(run.rsplit("/", 2)[0]))
    return counts


def finished_list(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/warehouse/finished"


def finished_warehouse(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The clean tables of the newest finished ``load_review_warehouse`` into ``out_dir``, by name."""
    runs = spark.read.schema("run string, tables array<string>, finished timestamp").json(finished_list(out_dir))
    newest = runs.orderBy(F.desc("finished")).first()
    return {name: spark.read.parquet(f"{newest['run']}/{name}") for name in newest["tables"]}
