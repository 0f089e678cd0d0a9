"""One place that knows where the raw exports live and hands out the clean
tables built from them. Nothing is read until a plan needs it, and every
property returns a lazy DataFrame, so Catalyst still prunes columns and
pushes filters down to the parquet scan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import ingest


class ReviewTables:
    """Raw and clean tables under one folder holding ``<name>.parquet`` files
    (or folders) for business, review, reviewer, checkin, tip, weather,
    zip_income, site_notes and chat_log."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}"

    def raw(self, name: str) -> DataFrame:
        return ingest.read_raw(self.spark, self.path(name), name, self.fmt)

    @cached_property
    def businesses(self) -> DataFrame:
        """Clean businesses with both the raw categories text and the list."""
        return ingest.business_dimension(self.raw("business"))

    @cached_property
    def reviews(self) -> DataFrame:
        return ingest.clean_reviews(self.raw("review"))

    def reviews_with(self, *columns: str) -> DataFrame:
        """Clean reviews with only their id and these columns (see ``ingest.clean_reviews``)."""
        return ingest.clean_reviews(self.raw("review"), *columns)

    @cached_property
    def reviewers(self) -> DataFrame:
        return ingest.clean_reviewers(self.raw("reviewer"))

    @cached_property
    def visits(self) -> DataFrame:
        return ingest.checkin_visits(self.raw("checkin"))

    @cached_property
    def tips(self) -> DataFrame:
        return ingest.clean_tips(self.raw("tip"))

    @cached_property
    def observations(self) -> DataFrame:
        return ingest.weather_observations(self.raw("weather"))

    @cached_property
    def zip_incomes(self) -> DataFrame:
        return ingest.zip_incomes(self.raw("zip_income"))

    @cached_property
    def site_notes(self) -> DataFrame:
        return self.raw("site_notes")

    @cached_property
    def chat_log(self) -> DataFrame:
        return self.raw("chat_log")
