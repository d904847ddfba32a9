"""Stored tables: file layout, typed reads and SQL views.

A warehouse folder holds one Parquet dataset per table. The file names are
those of the row tables an earlier loader wrote (``match_rows.parquet`` and so
on); the loader in this package writes the same layout, so every report runs
unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_DDL

# Table name -> dataset name inside a warehouse folder.
TABLE_FILES = {
    "players": "player_rows",
    "matches": "match_rows",
    "innings": "innings_rows",
    "deliveries": "delivery_rows",
}
MEMBERS_FILE = "match_json"

# Names a caller may use for a stored table: the table name or its dataset name.
TABLE_ALIASES = {**{k: k for k in TABLE_FILES}, **{v: k for k, v in TABLE_FILES.items()}}


def dataset_path(base: str, dataset: str) -> str:
    return f"{base.rstrip('/')}/{dataset}.parquet"


def table_path(base: str, table: str) -> str:
    return dataset_path(base, TABLE_FILES[canonical_table(table)])


def canonical_table(name: str) -> str:
    try:
        return TABLE_ALIASES[name]
    except KeyError:
        known = sorted(TABLE_ALIASES)
        raise ValueError(f"unknown table {name!r}; expected one of {known}") from None


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    name = canonical_table(table)
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(base, name))


def read_members(spark: SparkSession, base: str) -> DataFrame:
    """Read staged archive members: archive, member_pos, member, modified, body."""
    return spark.read.parquet(dataset_path(base, MEMBERS_FILE)).select(
        "archive", "member_pos", "member", "modified", "body")


def read_archive_files(spark: SparkSession, base: str) -> DataFrame:
    """Downloaded archives as binary rows: path, modificationTime, length, content."""
    return spark.read.parquet(dataset_path(base, "archive_files"))


@dataclass
class Warehouse:
    """The four tables of one warehouse folder, read lazily."""

    spark: SparkSession
    base: str

    @property
    def players(self) -> DataFrame:
        return read_table(self.spark, self.base, "players")

    @property
    def matches(self) -> DataFrame:
        return read_table(self.spark, self.base, "matches")

    @property
    def innings(self) -> DataFrame:
        return read_table(self.spark, self.base, "innings")

    @property
    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.base, "deliveries")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def register_views(self) -> list[str]:
        """Expose the tables to SQL under both table and dataset names."""
        names = []
        for table, dataset in TABLE_FILES.items():
            df = self.table(table)
            df.createOrReplaceTempView(table)
            df.createOrReplaceTempView(dataset)
            names += [table, dataset]
        return names
