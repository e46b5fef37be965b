"""The landing zone: an append-only history of ERP extracts for each source table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.sources.files import Location
from duebook.sources.schemas import HOLIDAYS_SCHEMA, SOURCE_TABLES


@dataclass(frozen=True)
class Extracts:
    """A directory with one Parquet table ``<name>.parquet`` per source table, plus the holidays.

    A table may be a single file or a directory, ideally partitioned by ``extract_date``. Extracts
    are immutable once landed.
    """

    spark: SparkSession
    folder: str
    last_day: date | None = None
    loaded_day: date | None = None

    def through(self, day: date) -> Extracts:
        """Return a view of the landing zone as of ``day``, inclusive."""
        return replace(self, last_day=min(day, self.last_day or day))

    def after(self, day: date | None) -> Extracts:
        """Return a view of the extracts dated after ``day``. None leaves the bounds unchanged."""
        return (
            replace(self, loaded_day=max(day, self.loaded_day or day)) if day else self
        )

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def covers(self, day: date) -> bool:
        return (self.loaded_day or date.min) < day <= (self.last_day or date.max)

    def within(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``extract_date`` is within this view's date bounds."""
        if self.last_day:
            df = df.filter(f"extract_date <= DATE '{self.last_day}'")
        if self.loaded_day:
            df = df.filter(f"extract_date > DATE '{self.loaded_day}'")
        return df

    def read(self, table_name: str) -> DataFrame:
        """Read a table's extracts, resolving columns by name against the declared schema."""
        reader = self.spark.read.schema(SOURCE_TABLES[table_name].extract_schema)
        return self.within(reader.parquet(self.path(table_name)))

    def holidays(self) -> DataFrame:
        return self.spark.read.schema(HOLIDAYS_SCHEMA).parquet(self.path("holidays"))

    def dates(self, table_name: str) -> list[date]:
        """Return a table's distinct extract dates in ascending order."""
        dates_df = self.read(table_name).select("extract_date").distinct()
        return sorted(row.extract_date for row in dates_df.collect())

    def has_landed(self, table_name: str, day: date) -> bool:
        return Location(
            self.spark, f"{self.path(table_name)}/extract_date={day}"
        ).exists()

    def land(self, table_name: str, day: date, df: DataFrame) -> bool:
        """Write one extract atomically. Return False if the partition for ``day`` already exists."""
        if self.has_landed(table_name, day):
            return False
        table_dir = Location(self.spark, self.path(table_name))
        staging_dir = table_dir / f".landing-{uuid4().hex}"
        df.select(SOURCE_TABLES[table_name].schema.names).write.parquet(
            staging_dir.path
        )
        staging_dir.rename_to(table_dir / f"extract_date={day}")
        return True


def first_extract_date(raw_df: DataFrame) -> Column:
    """Return a raw table's earliest extract date as a scalar subquery."""
    return raw_df.selectExpr("min(extract_date)").scalar()


def latest_extract_date(raw_df: DataFrame) -> Column:
    """Return a raw table's latest extract date as a scalar subquery."""
    return raw_df.selectExpr("max(extract_date)").scalar()


def filter_by_extract_date(df: DataFrame, day: date | Column) -> DataFrame:
    """Return the rows extracted on ``day``."""
    return df.filter(col("extract_date") == day)


def latest_extract(raw_df: DataFrame) -> DataFrame:
    return filter_by_extract_date(raw_df, latest_extract_date(raw_df))
