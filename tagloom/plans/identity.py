"""Device identities: MACs and device ids joined through the daily link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.common import present_key
from tagloom.operators.graph import connected_components, with_component_sizes
from tagloom.sources.tables import read_table


def link_edges(links: DataFrame, max_dids_per_mac: int = 50) -> DataFrame:
    """Edges ``m:<mac>`` to ``d:<did>``, without MACs shared by more than ``max_dids_per_mac`` dids.

    A MAC linked to that many devices is a placeholder (a default address
    written by many devices), and following it would merge unrelated
    identities. Its device ids stay only if linked elsewhere.
    """
    pairs = links.where(present_key("mac") & F.col("did").isNotNull()).select("mac", "did").distinct()
    shared = pairs.groupBy("mac").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_dids_per_mac)
    kept = pairs.join(shared.select("mac"), "mac", "left_anti")
    return kept.select(
        F.concat(F.lit("m:"), F.col("mac")).alias("src"), F.concat(F.lit("d:"), F.col("did")).alias("dst")
    )


def device_identity_components(spark: SparkSession, tables_dir: str, max_dids_per_mac: int = 50) -> DataFrame:
    """Every MAC and device-id node with its component (smallest node label) and component size."""
    edges = link_edges(read_table(spark, tables_dir, "device_ids"), max_dids_per_mac)
    return with_component_sizes(connected_components(edges))
