"""Structured Streaming versions of review ingest, five-star bursts and
daily visit counts.

Progress and operator state live in each query's checkpoint folder, so a
stopped query restarted on the same folders resumes where it left off.
Sinks are built so that a micro-batch replayed after a failure cannot count
twice:

* clean reviews go to Spark's parquet file sink, which commits each batch
  exactly once through its metadata log; a streaming ``dropDuplicates`` on
  ``review_id`` keeps every id ever written in state, so a repeat arriving
  however late is dropped;
* running counts (daily 5-star reviews, daily visits) are emitted in update
  mode as absolute values and appended per batch; counts only grow, so the
  current value of a key is the maximum ever written for it, and a replayed
  or partly written batch changes nothing.

"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.operators.fraud import spike_windows
from reviewlake.schemas import RAW_SCHEMAS
from reviewlake.session import join_path, new_run_dir
from reviewlake.sources.ingest import CLEAN_REVIEW_COLUMNS, review_checks, with_clean


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving at ``source`` (a folder, a file or a pattern), read with the
    entity's explicit schema. State of the stream's queries is kept on disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(RAW_SCHEMAS[entity])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_review_ingest(raw_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
                        once: bool = True):
    """Start two queries: clean, de-duplicated reviews into ``table_path``
    and invalid rows with their reason into ``quarantine_path``."""
    checked = review_checks(raw_stream)
    clean = (
        checked.filter(F.col("reason").isNull())
        .dropDuplicates(["review_id"])
        .select(
            "review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"), "useful", "funny",
            "cool", "text", "review_ts", F.to_date("review_ts").alias("review_date"),
        )
    )
    bad = checked.filter(F.col("reason").isNotNull()).drop("review_ts")
    q_clean = _trigger(
        clean.writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", f"{checkpoint_dir}/reviews"),
        once,
    ).start()
    q_bad = _trigger(
        bad.writeStream.format("parquet").outputMode("append")
        .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        once,
    ).start()
    return q_clean, q_bad


def _append_counts(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    return write


def start_running_counts(counts: DataFrame, counts_path: str, checkpoint_dir: str, once: bool = True):
    return _trigger(
        counts.writeStream.outputMode("update").foreachBatch(_append_counts(counts_path))
        .option("checkpointLocation", checkpoint_dir),
        once,
    ).start()


FIVE_STAR_DAILY_SCHEMA = "business_id string, review_date date, n bigint"
DAILY_VISITS_SCHEMA = "business_id string, checkin_date date, visits bigint"
CLEAN_REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars int, useful bigint, funny bigint, "
    "cool bigint, text string, review_ts timestamp_ntz, review_date date"
)


def current_counts(spark: SparkSession, counts_path: str, schema: str, keys: list[str], value: str,
                   partition_by: str | None = None) -> DataFrame:
    """The current count of each key: the largest value written for it. With ``partition_by``, one of the keys, rows
    are shuffled by it alone, so that a later window over it needs no second shuffle. A file holds each key at most
    once, so combining rows before the shuffle would save little."""
    written = spark.read.schema(schema).parquet(counts_path)
    if partition_by:
        written = written.repartition(partition_by)
    return written.groupBy(*keys).agg(F.max(value).alias(value))


def start_five_star_daily(raw_stream: DataFrame, counts_path: str, checkpoint_dir: str, once: bool = True):
    """Daily 5-star review counts per business, each review counted once."""
    checked = review_checks(raw_stream).filter(F.col("reason").isNull() & (F.col("stars") == 5.0))
    daily = (
        checked.dropDuplicates(["review_id"])
        .groupBy("business_id", F.to_date("review_ts").alias("review_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return start_running_counts(daily, counts_path, checkpoint_dir, once)


def spikes_from_daily(spark: SparkSession, counts_path: str, days: int = 30, min_count: int = 10) -> DataFrame:
    """Burst windows from the maintained daily counts."""
    daily = current_counts(spark, counts_path, FIVE_STAR_DAILY_SCHEMA, ["business_id", "review_date"], "n")
    return spike_windows(daily.withColumnRenamed("review_date", "window_start"), days, min_count)


def start_daily_checkins(raw_stream: DataFrame, counts_path: str, checkpoint_dir: str, once: bool = True):
    """Visits per business and day; rows of one business in different
    batches add up, repeated times count."""
    from reviewlake.sources.ingest import checkin_visits

    daily = checkin_visits(raw_stream).groupBy("business_id", "checkin_date").agg(F.count(F.lit(1)).alias("visits"))
    return start_running_counts(daily, counts_path, checkpoint_dir, once)


REVIEW_DAYS_SCHEMA = "business_id string, review_date date, reviews bigint"


def by_day(rows: DataFrame, ts: str, day: str, count: str, max_late: str | None, once_each: str | None = None) -> DataFrame:
    """Rows per business and day; rows that repeat the key ``once_each`` count once. With ``max_late``, such as
    ``"30 days"``, days that long before the latest are final, and their state is dropped."""
    rows = rows.withColumn(ts, F.col(ts).cast("timestamp"))
    if max_late:
        rows = rows.withWatermark(ts, max_late)
    if once_each:
        rows = rows.dropDuplicatesWithinWatermark([once_each]) if max_late else rows.dropDuplicates([once_each])
    days = rows.groupBy("business_id", F.window(ts, "1 day").alias("day")).agg(F.count(F.lit(1)).alias(count))
    return days.select("business_id", F.to_date("day.start").alias(day), count)


def start_review_and_visit_days(reviews: DataFrame, checkins: DataFrame, out_dir: str, max_late: str | None = None,
                                once: bool = True):
    """Start two queries that keep reviews and visits per business and day, from raw streams of both."""
    from reviewlake.sources.ingest import checkin_visits

    clean = review_checks(reviews).filter(F.col("reason").isNull())
    review_days = by_day(clean, "review_ts", "review_date", "reviews", max_late, "review_id")
    visit_days = by_day(checkin_visits(checkins), "checkin_ts", "checkin_date", "visits", max_late)
    return [
        start_running_counts(days, f"{out_dir}/{name}", f"{out_dir}/_checkpoints/{name}", once)
        for name, days in (("review_days", review_days), ("visit_days", visit_days))
    ]


def visits_after_reviews(review_days: DataFrame, visit_days: DataFrame, days: int = 7) -> DataFrame:
    """For each business and day with reviews, its visits in the ``days`` days after. Both tables have one row per
    business and day, so a window over one business stays small however busy it is."""
    visit_days = visit_days.dropna(subset=["business_id", "checkin_date"])
    both = review_days.select("business_id", "review_date", "reviews").unionByName(
        visit_days.select("business_id", F.col("checkin_date").alias("review_date"), "visits"), allowMissingColumns=True
    )
    after = Window.partitionBy("business_id").orderBy(F.unix_date("review_date")).rangeBetween(1, days)
    counted = both.withColumn("visits_after", F.coalesce(F.sum("visits").over(after), F.lit(0)))
    return counted.filter(F.col("reviews").isNotNull()).drop("visits")


# --- runnable jobs over a folder of arriving files ------------------------------------


def _await(queries) -> None:
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that only a table's own path matches. Unlike the plain path, it
    may be a folder of part files or a single file."""
    return join_path(data_dir, f"{name}.parque[t]")


def _stream_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The fixed place of a job under ``out_dir``, where a later call goes on; a new one without it."""
    return f"{out_dir.rstrip('/')}/{job}" if out_dir else new_run_dir(spark, job)


def stream_review_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean reviews from the review table, a file or a folder of files. With
    ``out_dir``, a second call reads only what has arrived since."""
    run = _stream_dir(spark, "stream_review_ingest", out_dir)
    raw = read_stream(spark, table_pattern(data_dir, "review"), "review", max_files_per_trigger)
    _await(start_review_ingest(raw, f"{run}/reviews", f"{run}/review_quarantine", f"{run}/_checkpoints"))
    return spark.read.schema(CLEAN_REVIEW_SCHEMA).parquet(f"{run}/reviews").select(*CLEAN_REVIEW_COLUMNS)


def stream_five_star_spikes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Burst windows over all reviews that have arrived; ``out_dir`` as above."""
    run = _stream_dir(spark, "stream_five_star_spikes", out_dir)
    raw = read_stream(spark, table_pattern(data_dir, "review"), "review", max_files_per_trigger)
    _await(start_five_star_daily(raw, f"{run}/daily_five_star", f"{run}/_checkpoints"))
    return spikes_from_daily(spark, f"{run}/daily_five_star")


def stream_daily_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits per business and day over all rows that have arrived; ``out_dir`` as above."""
    run = _stream_dir(spark, "stream_daily_checkins", out_dir)
    raw = read_stream(spark, table_pattern(data_dir, "checkin"), "checkin", max_files_per_trigger)
    _await(start_daily_checkins(raw, f"{run}/daily_visits", f"{run}/_checkpoints"))
    return current_counts(spark, f"{run}/daily_visits", DAILY_VISITS_SCHEMA, ["business_id", "checkin_date"], "visits")


def visit_after_review_stream(spark: SparkSession, data_dir: str, days: int = 7, max_late: str | None = None,
                              out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits in the days after each day with reviews, over all rows that have arrived; ``out_dir`` as above."""
    run = _stream_dir(spark, "visit_after_review_stream", out_dir)
    reviews, checkins = (
        read_stream(spark, table_pattern(data_dir, name), name, max_files_per_trigger) for name in ("review", "checkin")
    )
    _await(start_review_and_visit_days(reviews, checkins, run, max_late))
    review_days, visit_days = (
        current_counts(spark, f"{run}/{name}", schema, ["business_id", day], count, partition_by="business_id")
        for name, schema, day, count in (
            ("review_days", REVIEW_DAYS_SCHEMA, "review_date", "reviews"),
            ("visit_days", DAILY_VISITS_SCHEMA, "checkin_date", "visits"),
        )
    )
    return visits_after_reviews(review_days, visit_days, days)


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

VISIT_AFTER_REVIEW_STREAM_SQL = with_clean("clean_reviews", "visits") + """, days AS (
    SELECT business_id, review_date, count(*) AS reviews FROM clean_reviews GROUP BY ALL
)
SELECT d.business_id, review_date, reviews, count(v.business_id) AS visits_after
FROM days d LEFT JOIN visits v ON v.business_id = d.business_id AND v.checkin_date BETWEEN review_date + 1 AND review_date + 7
GROUP BY ALL"""
