"""Flattening nested device reports and event settings.

Device reports carry a nested ``device`` struct, an array of app structs,
a tag array and an array of screen sizes; event rows carry their settings
as JSON text. These jobs lift them to flat, leaf-only tables for loading
into stores that have no nested types. Each row is flattened where it
lies: nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.nested import flatten_nested, flatten_structs
from tagloom.sources.documents import with_parsed_json
from tagloom.sources.tables import read_table

PROPS_SCHEMA = "net string, res string, vol int, hdmi struct<port int, cec boolean>, apps array<string>"


def report_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports flattened to leaves, exploding every array and keeping rows for empty ones."""
    return flatten_nested(read_table(spark, tables_dir, "device_reports"))


def report_app_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per app element with its 0-based position; one null row for a null or empty list."""
    reports = read_table(spark, tables_dir, "device_reports")
    return reports.select("report_id", F.posexplode_outer("apps").alias("pos", "app"))


def report_device_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with nested struct fields lifted to columns; arrays kept unchanged."""
    return flatten_structs(read_table(spark, tables_dir, "device_reports"))


def event_props_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's JSON settings parsed under a declared schema and flattened, exploding the app list.

    Missing or mistyped fields are null; null or invalid JSON gives all
    leaves null.
    """
    events = read_table(spark, tables_dir, "device_events").select("event_id", "props")
    return flatten_nested(with_parsed_json(events, "props", PROPS_SCHEMA, "props"))
