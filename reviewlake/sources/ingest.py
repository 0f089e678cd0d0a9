"""Readers for the raw exports and the cleaning rules that turn them into
typed tables: clean businesses, reviews, reviewers, visits, tips, weather
observations and ZIP incomes.

Every cleaner is a lazy ``DataFrame -> DataFrame`` function. Repeated
deliveries are collapsed on a uniformly hashed key (``review_id``), never on
``business_id``, so one very busy business cannot land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.columns import (
    category_list,
    decimal_text,
    elite_year_list,
    exact_date,
    exact_timestamp,
    friend_count,
)
from reviewlake.schemas import RAW_SCHEMAS

# Column names used by catalog tables that prefix review and user columns.
PREFIXED_DIALECT = {
    "review": {
        "rev_id": "review_id", "rev_user_id": "user_id", "rev_business_id": "business_id",
        "rev_stars": "stars", "rev_useful": "useful", "rev_funny": "funny", "rev_cool": "cool",
        "rev_text": "text", "rev_timestamp": "date", "rev_date": "date",
    },
    "reviewer": {
        "user_name": "name", "user_review_count": "review_count", "user_member_since": "member_since",
        "user_useful": "useful", "user_funny": "funny",
        "user_cool": "cool", "user_elite": "elite", "user_friends": "friends", "user_fans": "fans",
        "user_average_stars": "average_stars",
    },
    "checkin": {"checkin_dates": "date"},
}


def conform(df: DataFrame, entity: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename a prefixed catalog dialect to the raw names and cast to the raw
    schema; the dialect is detected from the columns, not the table name.
    ``renames`` adds the caller's own column names to the known ones. A date
    or timestamp column becomes the text of an export; a date counts from
    midnight. A missing column is an error."""
    renames = {**(renames or {}), **PREFIXED_DIALECT.get(entity, {})}
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    if entity == "review" and dict(df.dtypes).get("date") == "date":
        df = df.withColumn("date", F.date_format("date", "yyyy-MM-dd 00:00:00"))
    schema = RAW_SCHEMAS[entity]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"the {entity} table has no column for {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, path: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw entity (parquet, json lines or csv) with its explicit schema."""
    reader = spark.read.schema(RAW_SCHEMAS[entity])
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def read_entity_json(spark: SparkSession, path: str, entity: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Read a JSON-lines export of one entity with its explicit schema.
    ``renames`` gives the raw name of each column that the export calls otherwise."""
    own = {new: old for old, new in (renames or {}).items()}
    schema = T.StructType([T.StructField(own.get(f.name, f.name), f.dataType) for f in RAW_SCHEMAS[entity].fields])
    raw = spark.read.schema(schema).json(path)
    return raw.select(*[F.col(own.get(f.name, f.name)).alias(f.name) for f in RAW_SCHEMAS[entity].fields])


def read_entity_table(spark: SparkSession, name: str, entity: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Read a catalog table in either column dialect as the raw entity."""
    return conform(spark.table(name), entity, renames)


# --- cleaners ---------------------------------------------------------------


def clean_businesses(raw: DataFrame) -> DataFrame:
    """One row per business with categories parsed into a list."""
    return raw.dropDuplicates(["business_id"]).select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
        "stars", "review_count", "is_open", category_list("categories").alias("categories"),
        "attributes", "hours",
    )


def business_dimension(raw: DataFrame) -> DataFrame:
    """Clean businesses keeping the raw categories text next to the parsed
    list, as the substring-based cuisine and restaurant tests need it. Ids
    are unique in the export, so filters reach the scan without a shuffle."""
    return raw.select(
        "business_id", "name", "address", "city", "state", "postal_code", "stars",
        "review_count", "is_open", F.col("categories").alias("categories_text"),
        category_list("categories").alias("categories"), "attributes",
    )


def review_checks(raw: DataFrame) -> DataFrame:
    """Raw reviews with ``review_ts`` parsed and ``reason`` set for rows that
    cannot be used (``bad_stars`` first, then ``bad_date``)."""
    ts = exact_timestamp("date")
    good_stars = F.coalesce(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))
    return raw.withColumn("review_ts", ts).withColumn(
        "reason",
        F.when(~good_stars, F.lit("bad_stars")).when(F.col("review_ts").isNull(), F.lit("bad_date")),
    )


CLEAN_REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
    "review_ts", "review_date",
]


def clean_reviews(raw: DataFrame, *columns: str) -> DataFrame:
    """Valid reviews, one row per review_id, with only the given columns
    beside the id, or all. Repeated deliveries are exact copies, so they are
    also equal in a part of their columns: a ``distinct`` over that part
    collapses them, and neither the scan nor the shuffle carries the rest."""
    checked = review_checks(raw).filter(F.col("reason").isNull())
    return checked.withColumns(
        {"stars": F.col("stars").cast("int"), "review_date": F.to_date("review_ts")}
    ).select(*(dict.fromkeys(("review_id", *columns)) if columns else CLEAN_REVIEW_COLUMNS)).distinct()


def review_quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, as delivered, with the reason."""
    return review_checks(raw).filter(F.col("reason").isNotNull()).drop("review_ts")


def clean_reviewers(raw: DataFrame) -> DataFrame:
    """One row per user with join date, elite years and friend count parsed."""
    return raw.select(
        "user_id", "name", "review_count", "fans", "useful", "funny", "cool", "average_stars",
        exact_date(F.substring("member_since", 1, 10)).alias("joined_date"),
        elite_year_list("elite").alias("elite_years"),
        friend_count("friends").alias("friend_count"),
    )


def elite_years(raw_reviewers: DataFrame) -> DataFrame:
    """One row per user and elite year."""
    return (
        raw_reviewers
        .select("user_id", F.explode(elite_year_list("elite")).alias("elite_year"))
    )


def checkin_visits(raw: DataFrame) -> DataFrame:
    """One row per valid visit time; repeated times and rows all count.
    Items are parsed and filtered inside the array before exploding, so a
    very long row costs one pass and no shuffle."""
    times = F.filter(
        F.transform(F.split("date", ","), lambda x: exact_timestamp(F.trim(x))),
        lambda t: t.isNotNull(),
    )
    return raw.select("business_id", F.explode(times).alias("checkin_ts")).select(
        "business_id", "checkin_ts", F.to_date("checkin_ts").alias("checkin_date"),
        F.year("checkin_ts").alias("year"), F.month("checkin_ts").alias("month"),
        F.hour("checkin_ts").alias("hour"),
    )


def clean_tips(raw: DataFrame) -> DataFrame:
    """Tips without repeated deliveries; a bad date leaves the tip in."""
    ts = exact_timestamp("date")
    return raw.distinct().select(
        "user_id", "business_id", "text", "compliment_count",
        ts.alias("tip_ts"), F.to_date(ts).alias("tip_date"),
    )


def weather_observations(raw: DataFrame) -> DataFrame:
    """One typed row per station and day."""
    return (
        raw.select(
            "station", exact_date(F.trim("date")).alias("obs_date"),
            decimal_text("tmax").alias("tmax_f"), decimal_text("tmin").alias("tmin_f"),
            decimal_text("prcp").alias("prcp_in"), decimal_text("awnd").alias("awnd"),
        )
        .filter(F.col("obs_date").isNotNull())
        .dropDuplicates(["station", "obs_date"])
    )


def zip_incomes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Census lines shaped ``["ZCTA5 19001","52000","19001"],`` to one row per
    ZIP with its largest usable median income. Headers, blank lines, four-field
    lines and incomes that are null, negative or not numbers drop out."""
    line = F.col(line_col)
    body = F.trim(F.regexp_replace(F.regexp_replace(F.trim(line), ",+$", ""), r'[\[\]"]', ""))
    fields = F.split(body, ",")
    income = F.trim(F.get(fields, 1))
    parsed = lines.filter(line.contains("ZCTA5")).select(
        F.when(F.size(fields) == 3, F.trim(F.get(fields, 2))).alias("zip_code"),
        F.when(income.rlike(r"^\d+\z"), income.try_cast("bigint")).alias("median_income"),
    )
    return (
        parsed.filter(F.col("zip_code").isNotNull() & (F.col("median_income") > 0))
        .groupBy("zip_code")
        .agg(F.max("median_income").alias("median_income"))
    )


def read_zip_income_text(spark: SparkSession, path: str) -> DataFrame:
    """ZIP incomes from a plain text census export."""
    return zip_incomes(spark.read.text(path), "value")


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Weather observations from a CSV export; its header names the columns, in any order and case."""
    raw = spark.read.option("header", "true").csv(path)
    return weather_observations(raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["weather"].fields]))


# --- reference SQL ------------------------------------------------------------
# DuckDB statements of the clean tables over the raw tables (registered as
# views under their raw names). Analyses compose them into reference queries
# that tests compare with the Spark results.

_TS_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
_TS_FMT = "'%Y-%m-%d %H:%M:%S'"

CLEAN_TABLES_SQL = {
    "clean_reviews": rf"""
    SELECT DISTINCT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars, useful, funny, cool, text,
        try_strptime(date, {_TS_FMT}) AS review_ts, CAST(try_strptime(date, {_TS_FMT}) AS DATE) AS review_date
    FROM review
    WHERE stars IN (1, 2, 3, 4, 5) AND regexp_full_match(date, {_TS_RE})
      AND try_strptime(date, {_TS_FMT}) IS NOT NULL""",
    "clean_businesses": """
    SELECT business_id, name, address, city, state, postal_code, stars, review_count, is_open,
        categories AS categories_text, attributes
    FROM business""",
    "business_categories": """
    SELECT DISTINCT business_id, trim(c) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM business WHERE categories IS NOT NULL)
    WHERE trim(c) <> ''""",
    "clean_reviewers": r"""
    SELECT user_id, name, review_count, fans, useful, funny, cool, average_stars,
        CASE WHEN regexp_full_match(substr(member_since, 1, 10), '\d{4}-\d{2}-\d{2}')
             THEN TRY_CAST(substr(member_since, 1, 10) AS DATE) END AS joined_date, elite
    FROM reviewer""",
    "reviewer_elite_years": """
    SELECT DISTINCT user_id, CAST(y AS INTEGER) AS elite_year
    FROM (SELECT user_id, unnest(string_split(regexp_replace(
              ',' || array_to_string(list_transform(string_split(elite, ','), lambda x: trim(x)), ',') || ',',
              ',20,20,', ',2020,', 'g'), ',')) AS y
          FROM reviewer WHERE elite IS NOT NULL)
    WHERE TRY_CAST(y AS INTEGER) BETWEEN 2004 AND 2030""",
    "visits": rf"""
    SELECT business_id, ts AS checkin_ts, CAST(ts AS DATE) AS checkin_date, CAST(year(ts) AS INTEGER) AS year,
        CAST(month(ts) AS INTEGER) AS month, CAST(hour(ts) AS INTEGER) AS hour
    FROM (SELECT business_id, trim(item) AS item, try_strptime(trim(item), {_TS_FMT}) AS ts
          FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM checkin WHERE date IS NOT NULL))
    WHERE regexp_full_match(item, {_TS_RE}) AND ts IS NOT NULL""",
    "clean_tips": rf"""
    SELECT user_id, business_id, text, compliment_count,
        CASE WHEN regexp_full_match(date, {_TS_RE}) THEN try_strptime(date, {_TS_FMT}) END AS tip_ts,
        CAST(CASE WHEN regexp_full_match(date, {_TS_RE}) THEN try_strptime(date, {_TS_FMT}) END AS DATE) AS tip_date
    FROM (SELECT DISTINCT * FROM tip)""",
    "zip_incomes": """
    SELECT zip_code, max(inc) AS median_income
    FROM (SELECT trim(f[3]) AS zip_code, TRY_CAST(trim(f[2]) AS BIGINT) AS inc
          FROM (SELECT string_split(trim(regexp_replace(regexp_replace(trim(line), ',+$', ''), '[\\[\\]"]', '', 'g')), ',') AS f
                FROM zip_income WHERE line LIKE '%ZCTA5%')
          WHERE len(f) = 3 AND regexp_full_match(trim(f[2]), '[0-9]+'))
    WHERE inc > 0
    GROUP BY zip_code""",
}


def with_clean(*names: str) -> str:
    """A ``WITH`` clause defining the named clean tables for DuckDB."""
    return "WITH " + ",\n".join(f"{n} AS ({CLEAN_TABLES_SQL[n]})" for n in names) + "\n"


def rounded(expr: str, scale: int) -> str:
    """Half-up rounding of a double on its shortest decimal form in DuckDB,
    matching Spark's ``round``."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {scale}) AS DOUBLE)"


INGEST_REVIEWS_SQL = with_clean("clean_reviews") + "SELECT * FROM clean_reviews"
INGEST_CHECKINS_SQL = with_clean("visits") + "SELECT * FROM visits"
INGEST_TIPS_SQL = with_clean("clean_tips") + "SELECT * FROM clean_tips"
INGEST_ZIP_INCOME_SQL = with_clean("zip_incomes") + "SELECT * FROM zip_incomes"

CLEAN_TABLES_SQL["observations"] = r"""
    SELECT DISTINCT station, CAST(date AS DATE) AS obs_date,
        CASE WHEN regexp_full_match(trim(tmax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(tmax) AS DOUBLE) END AS tmax_f,
        CASE WHEN regexp_full_match(trim(tmin), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(tmin) AS DOUBLE) END AS tmin_f,
        CASE WHEN regexp_full_match(trim(prcp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(prcp) AS DOUBLE) END AS prcp_in,
        CASE WHEN regexp_full_match(trim(awnd), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(awnd) AS DOUBLE) END AS awnd
    FROM weather WHERE regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}') AND TRY_CAST(trim(date) AS DATE) IS NOT NULL"""

INGEST_WEATHER_SQL = with_clean("observations") + "SELECT * FROM observations"

# The streaming ingest must end equal to the batch ingest of the same rows.
STREAM_REVIEW_INGEST_SQL = INGEST_REVIEWS_SQL
