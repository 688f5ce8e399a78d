"""Catalog helpers: databases, quoted names and table drops."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

ROOT_PROPERTY = "tagloom.root"


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, location: str, prefix: str = "tagloom") -> str:
    """Open the database stored under ``location``, creating it if it is missing, and return its name."""
    name = f"{prefix}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
