"""Areas of any shape in which pickups crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.geo import coords_in_range, nonzero_coords
from fareflow.functions.udfs import haversine_km_udf

# Cells per degree.
CELLS = 1000


def _touching(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each cell, the smallest one reached by steps to touching cells."""
    first: dict[tuple[int, int], tuple[int, int]] = {}
    for start in sorted(cells):
        if start in first:
            continue
        first[start], front = start, [start]
        while front:
            lat, lon = front.pop()
            for near in ((lat + i, lon + j) for i in (-1, 0, 1) for j in (-1, 0, 1)):
                if near in cells and near not in first:
                    first[near] = start
                    front.append(near)
    return first


def dense_pickup_areas(gps_trips: DataFrame, least_per_mille: int = 1) -> DataFrame:
    """Areas of touching grid cells that are dense with pickups.

    A cell is dense when it and its eight neighbours hold ``least_per_mille``
    thousandths of all located pickups or more. Since every pickup counts for
    nine cells, there are at most ``9000 / least_per_mille`` dense cells,
    however many trips there are; only these are linked in the driver. Returns
    ``cell_lat`` and ``cell_lon`` of each area's first cell, its ``cells``,
    ``pickups`` and ``extent_km`` between the corners of its pickups.
    """
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    located = gps_trips.where(nonzero_coords("pickup_longitude", "pickup_latitude") & coords_in_range("pickup_longitude", "pickup_latitude"))
    cells = located.groupBy(F.floor(lat * CELLS).cast("int").alias("lat"), F.floor(lon * CELLS).cast("int").alias("lon")).agg(
        F.count(F.lit(1)).alias("pickups"), F.min(lat).alias("south"), F.max(lat).alias("north"), F.min(lon).alias("west"), F.max(lon).alias("east"),
    )
    steps = F.array(*[F.struct((F.col("lat") + i).alias("lat"), (F.col("lon") + j).alias("lon"), F.lit(i == j == 0).alias("own")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    extent = ["pickups", "south", "north", "west", "east"]
    around = cells.select(F.inline(steps), *extent).groupBy("lat", "lon").agg(
        F.sum("pickups").alias("near"), *[F.max(F.when(F.col("own"), F.col(c))).alias(c) for c in extent]
    )
    total = cells.agg(F.coalesce(F.sum("pickups"), F.lit(0))).first()[0]
    dense = around.where(F.col("pickups").isNotNull() & (F.col("near") * 1000 >= least_per_mille * total)).drop("near").collect()
    first = _touching({(r.lat, r.lon) for r in dense})
    rows = [(*first[r.lat, r.lon], *[r[c] for c in extent]) for r in dense]
    placed = gps_trips.sparkSession.createDataFrame(rows, "cell_lat int, cell_lon int, pickups long, south double, north double, west double, east double")
    return placed.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("pickups").alias("pickups"),
        F.min("west").alias("west"), F.min("south").alias("south"), F.max("east").alias("east"), F.max("north").alias("north"),
    ).select("cell_lat", "cell_lon", "cells", "pickups", haversine_km_udf("west", "south", "east", "north").alias("extent_km"))
