"""Checks after a load: do the clean tables fit together?

Every failing row is written with the name of the check it fails, as JSON, so rows
of different tables share one table and can be looked into or loaded again. The
reviews and tips are read once for all of their checks. Ids that no table knows are
found among the distinct ids, so a busy business or user is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.checkins import total_checkins
from reviewlake.session import new_run_dir
from reviewlake.sources import ingest
from reviewlake.sources.ingest import with_clean
from reviewlake.sources.tables import ReviewTables

CHECKS = (
    "review_user", "review_business", "review_before_join", "tip_user", "tip_business", "visit_business", "stored_count"
)


def unknown_ids(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Ids of ``rows`` that ``known`` lacks, marked by a column ``no_<key>``."""
    return rows.select(key).distinct().join(known.select(key), key, "left_anti").withColumn(f"no_{key}", F.lit(True))


def failing(rows: DataFrame, checks: dict[str, Column], columns: list[str]) -> DataFrame:
    """(check_name, row) for each check that a row fails; ``checks`` gives the condition of failure."""
    names = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return rows.select(F.explode(names).alias("check_name"), F.to_json(F.struct(*columns)).alias("row"))


def failing_rows(t: ReviewTables) -> DataFrame:
    """Every clean row that fails a check, once for each."""
    users, businesses = t.reviewers.select("user_id", "joined_date"), t.raw("business").select("business_id", "review_count")
    found = []
    for name, rows in (("review", t.reviews), ("tip", t.tips)):
        ids = t.reviews_with("user_id", "business_id") if name == "review" else rows
        checks = {f"{name}_user": F.col("no_user_id"), f"{name}_business": F.col("no_business_id")}
        marked = rows.join(unknown_ids(ids, "user_id", users), "user_id", "left")
        marked = marked.join(unknown_ids(ids, "business_id", businesses), "business_id", "left")
        if name == "review":
            marked = marked.join(users, "user_id", "left")
            checks["review_before_join"] = F.col("review_date") < F.col("joined_date")
        found.append(failing(marked, checks, rows.columns))
    # Packed rows are looked up before they are unpacked to visits.
    visits = ingest.checkin_visits(t.raw("checkin").join(businesses, "business_id", "left_anti"))
    found.append(failing(visits, {"visit_business": F.lit(True)}, visits.columns))
    written = t.reviews_with("business_id").groupBy("business_id").agg(F.count(F.lit(1)).alias("clean_reviews"))
    stored = businesses.join(written, "business_id")
    found.append(failing(stored, {"stored_count": F.col("review_count") < F.col("clean_reviews")}, stored.columns))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def rows_checked(t: ReviewTables) -> DataFrame:
    """(check_name, rows_checked) of every check."""
    by_user = t.reviews_with("user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = t.reviewers.filter("joined_date is not null").select("user_id", F.lit(1).alias("joined"))
    reviews = by_user.join(joined, "user_id", "left").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("joined")).alias("dated"))
    tips, businesses = (df.agg(F.count(F.lit(1)).alias("all")) for df in (t.tips, t.raw("business")))
    visits = total_checkins(t.raw("checkin"))
    counts = {
        "review_user": (reviews, "all"), "review_business": (reviews, "all"), "review_before_join": (reviews, "dated"),
        "tip_user": (tips, "all"), "tip_business": (tips, "all"), "visit_business": (visits, visits.columns[0]),
        "stored_count": (businesses, "all"),
    }
    out = None
    for name in CHECKS:
        table, column = counts[name]
        row = table.select(F.lit(name).alias("check_name"), F.coalesce(column, F.lit(0)).cast("long").alias("rows_checked"))
        out = row if out is None else out.unionByName(row)
    return out


def check_clean_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all failing rows and return, for each check, how many rows it looked at and how many failed."""
    t = ReviewTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'checks', out_dir)}/failing_rows"
    rows = failing_rows(t)
    rows.write.parquet(path)
    failed = spark.read.schema(rows.schema).parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
    return rows_checked(t).join(failed, "check_name", "left").fillna(0, ["rows_failed"])


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

CHECK_CLEAN_TABLES_SQL = with_clean("clean_reviews", "clean_reviewers", "clean_tips", "visits") + """
SELECT 'review_user' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM reviewer)) AS rows_failed FROM clean_reviews
UNION ALL SELECT 'review_business', count(*),
    count(*) FILTER (business_id NOT IN (SELECT business_id FROM business)) FROM clean_reviews
UNION ALL SELECT 'review_before_join', count(joined_date), count(*) FILTER (review_date < joined_date)
    FROM clean_reviews JOIN clean_reviewers USING (user_id)
UNION ALL SELECT 'tip_user', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM reviewer)) FROM clean_tips
UNION ALL SELECT 'tip_business', count(*),
    count(*) FILTER (business_id NOT IN (SELECT business_id FROM business)) FROM clean_tips
UNION ALL SELECT 'visit_business', count(*),
    count(*) FILTER (business_id NOT IN (SELECT business_id FROM business)) FROM visits
UNION ALL SELECT 'stored_count', count(*), count(*) FILTER (review_count < n)
    FROM business LEFT JOIN (SELECT business_id, count(*) AS n FROM clean_reviews GROUP BY 1) USING (business_id)"""
