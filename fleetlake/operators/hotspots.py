"""Areas of neighbouring grid cells in which points concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.components import connected_components
from fleetlake.session import materialize

HOT_FACTOR = 2
CELLS_PER_DEGREE = 100
# Half of a cell's neighbours; the other half see the cell as their neighbour.
NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def hotspots(points: DataFrame, factor: int = HOT_FACTOR) -> DataFrame:
    """Connected areas of hot cells, for points with vin, lat_cell and long_cell.

    A cell is hot when it holds at least ``factor`` times the mean number of
    points of all cells with any. Hot cells that share an edge or a corner form
    one hotspot, named by its lowest cell.
    """
    seen = materialize(points.groupBy(F.struct("lat_cell", "long_cell").alias("cell"), "vin")
                       .agg(F.count(F.lit(1)).alias("points")), "cells")
    cells = seen.groupBy("cell").agg(F.sum("points").alias("points"))
    total = cells.agg(F.count(F.lit(1)).alias("cells"), F.sum("points").alias("points")).first()
    # The smallest whole number that is not below the limit, without rounding.
    least = -(-factor * total["points"] // total["cells"]) if total["cells"] else 0
    hot = materialize(cells.where(F.col("points") >= least).select("cell"), "hot-cells")
    beside = F.array(*[F.struct((F.col("cell.lat_cell") + i).alias("lat_cell"),
                                (F.col("cell.long_cell") + k).alias("long_cell")) for i, k in NEIGHBOURS])
    links = (hot.select(F.col("cell").alias("a"), F.explode(beside).alias("b"))
             .join(hot.select(F.col("cell").alias("b")), "b", "left_semi"))
    areas = (hot.join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
             .select("cell", F.coalesce("root", "cell").alias("first")))
    lat, long = F.col("cell.lat_cell"), F.col("cell.long_cell")
    return (seen.join(areas, "cell").groupBy("first")
            .agg(F.count_distinct("cell").alias("cells"), F.sum("points").alias("points"),
                 F.count_distinct("vin").alias("vehicles"),
                 (F.min(lat) / CELLS_PER_DEGREE).alias("min_lat"),
                 ((F.max(lat) + 1) / CELLS_PER_DEGREE).alias("max_lat"),
                 (F.min(long) / CELLS_PER_DEGREE).alias("min_long"),
                 ((F.max(long) + 1) / CELLS_PER_DEGREE).alias("max_long"))
            .select(F.col("first.lat_cell").alias("first_lat_cell"), F.col("first.long_cell").alias("first_long_cell"),
                    "cells", "points", "vehicles", "min_lat", "max_lat", "min_long", "max_long"))
