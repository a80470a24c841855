"""Fraud hotspots: contiguous geographic areas with elevated fraud rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.geo import has_valid_coordinates
from riskgate.operators.components import connected_components
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

CELLS_PER_DEGREE = 2
HOTSPOT_MIN_FRAUDS = 2
HOTSPOT_RATE_FACTOR = 2

# Adjacency is symmetric, so only four of a cell's eight neighbour offsets are needed.
FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(transactions: DataFrame) -> DataFrame:
    """Group adjacent grid cells with over twice the overall fraud rate, keyed by minimum cell."""
    hotspot_cells = materialize(
        _find_hotspot_cells(transactions).withColumn("node", _cell_id(0, 0))
    )
    neighbour_id = F.explode(
        F.array(*(_cell_id(*offset) for offset in FORWARD_NEIGHBOURS))
    )
    edges = hotspot_cells.select(
        F.col("node").alias("a"), neighbour_id.alias("b")
    ).join(hotspot_cells.select(F.col("node").alias("b")), "b", "left_semi")
    hotspots = (
        hotspot_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min(F.struct("cell_y", "cell_x")).alias("lowest"),
            F.count("*").alias("cells"),
            F.sum("transactions").alias("transactions"),
            F.sum("frauds").alias("frauds"),
        )
    )
    return hotspots.select("lowest.*", "cells", "transactions", "frauds")


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud hotspots in the labelled transaction history.

    Returns one row per group of adjacent half-degree cells, to inform location-based rules.
    """
    return find_hotspots(read_transactions(spark, data_dir))


def _find_hotspot_cells(transactions: DataFrame) -> DataFrame:
    geolocated = transactions.where(
        F.isnotnull("label_is_fraud") & has_valid_coordinates()
    )
    by_cell = geolocated.groupBy(
        F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    )
    cell_counts = materialize(
        by_cell.agg(
            F.count("*").alias("transactions"),
            F.count_if("label_is_fraud").alias("frauds"),
        )
    )
    total_rows, total_frauds = cell_counts.agg(
        F.sum("transactions"), F.sum("frauds")
    ).first()
    row_count, fraud_count = (
        F.col(name).cast("decimal(19,0)") for name in ("transactions", "frauds")
    )
    has_elevated_rate = (
        fraud_count * F.lit(total_rows)
        > row_count * F.lit(total_frauds) * HOTSPOT_RATE_FACTOR
    )
    return cell_counts.where((fraud_count >= HOTSPOT_MIN_FRAUDS) & has_elevated_rate)


def _cell_id(y_offset: int, x_offset: int) -> Column:
    """Encode the cell at the given offset as a long. The 32-bit shift keeps grid rows disjoint."""
    return (
        F.shiftleft(F.col("cell_y").cast("long") + y_offset, 32)
        + F.col("cell_x")
        + x_offset
    )
