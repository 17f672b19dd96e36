"""Geospatial k-nearest-neighbor search over artist locations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence, when

from playmart.functions.events import all_not_null
from playmart.functions.geo import cartesian_m, distance_m
from playmart.maintenance.dimensions import get_latest_coordinates
from playmart.operators.joins import lookup_join, shuffle_join
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ["x", "y", "z"]
CELL_KEY = ["level", *AXES]
# A cell's diagonal plus the one-meter tolerance for distance ties must not exceed twice its side length.
MIN_CELL_M = 4


def find_nearby_artists(
    catalog: DataFrame, neighbors: int = 5, radius_m: int = 50_000
) -> DataFrame:
    """Return each artist's exact nearest neighbors within the radius, ordered by distance in whole meters, then id.

    The search runs once per distinct location. It probes the surrounding cells of a grid whose resolution adapts to
    the local density, so dense areas cost no more per artist than sparse ones.
    """
    latest_locations = (
        catalog.filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(get_latest_coordinates().alias("at"))
    )
    # Normalize the longitude at the poles, where all longitudes refer to the same point.
    longitude = (
        when(F.abs("at.latitude") < 90, col("at.longitude"))
        .otherwise(0.0)
        .alias("longitude")
    )
    artists = materialize(
        latest_locations.filter(all_not_null("at")).select(
            "artist_id", "at.latitude", longitude
        )
    )
    # Fetch one extra neighbor, since the results for a location may include the artist itself.
    nearest = _find_nearest_by_location(artists, neighbors + 1, radius_m)
    neighbor_pairs = lookup_join(artists, nearest, COORDINATE_COLUMNS).filter(
        col("artist_id") != col("neighbor_id")
    )
    ranked = top_n_per_group(
        neighbor_pairs, ["artist_id"], ["distance_m", "neighbor_id"], neighbors
    )
    return ranked.select("artist_id", "position", "neighbor_id", "distance_m")


def _find_nearest_by_location(artists: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Return the `k` nearest artists within the radius of each location, using a hierarchical grid.

    Level 0 cells are as wide as the radius, and each further level halves the width. If a location's cell holds at
    least `k` artists, its nearest neighbors lie within that cell's diagonal, and hence in the surrounding cells of
    the next coarser level.
    """
    base_cell_m = radius_m + 1
    max_level = max(int(math.log2(base_cell_m / MIN_CELL_M)), 0)
    candidates = materialize(
        top_n_per_group(artists, COORDINATE_COLUMNS, ["artist_id"], k)
    )
    coordinates = cartesian_m(*COORDINATE_COLUMNS)
    cell_index = {
        axis: floor(coordinates[axis] / base_cell_m * F.pow(2, "level"))
        for axis in AXES
    }
    cells = candidates.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    ).withColumns(cell_index)

    dense_cells = materialize(
        cells.groupBy(*CELL_KEY).count().filter(col("count") >= k)
    )
    search_level = greatest(
        F.max(when(all_not_null("count"), col("level"))) - 1, lit(0)
    )
    location_cells = lookup_join(
        cells.filter(col("position") == 1), dense_cells, CELL_KEY, "left"
    )
    probes = location_cells.groupBy(*COORDINATE_COLUMNS).agg(
        search_level.alias("level")
    )
    for axis in AXES:
        probes = probes.withColumn(
            axis, explode(sequence(cell_index[axis] - 1, cell_index[axis] + 1))
        )

    targets = cells.select(
        *CELL_KEY,
        col("artist_id").alias("neighbor_id"),
        *(col(name).alias(f"other_{name}") for name in COORDINATE_COLUMNS),
    )
    within_radius = (
        shuffle_join(targets, probes, CELL_KEY)
        .select(
            *COORDINATE_COLUMNS,
            "neighbor_id",
            distance_m(*COORDINATE_COLUMNS, "other_latitude", "other_longitude").alias(
                "distance_m"
            ),
        )
        .filter(col("distance_m") <= radius_m)
    )
    return top_n_per_group(
        within_radius, COORDINATE_COLUMNS, ["distance_m", "neighbor_id"], k
    ).drop("position")
