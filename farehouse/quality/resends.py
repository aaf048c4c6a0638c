"""Detect near-duplicate records: the same trip resent with slightly different timestamps.

Two records match if they agree on `TRIP_MATCH_KEYS` and both their pickup and dropoff times are
within a tolerance. A group is a connected component of matches. Pairwise comparison does not
scale, since any number of records can share a vendor, route and fare. Instead, records are binned
into a pickup/dropoff time grid. Cells are one tolerance wide, so all records in a cell match.

1. Aggregate each cell to one row, regardless of its record count.
2. Sort cells within short pickup time buckets, drop isolated records, and merge consecutive
   matching cells into runs. This resolves nearly every group.
3. Check neighbouring cells, the only remaining source of matches. Their min/max times resolve
   most pairs, and only the rest need a record-level check.
4. Merge the runs with connected components, which handles match chains of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from farehouse.functions.clock import (
    MICROS_PER_SECOND,
    from_micros,
    floor_to_interval,
    to_micros,
)
from farehouse.functions.money import is_finite
from farehouse.operators.components import connected_components
from farehouse.operators.lookup import lookup
from farehouse.schema import DROPOFF, PICKUP, ROUTE
from farehouse.sources.scratch import materialize

TRIP_MATCH_KEYS = ("vendor_id", *ROUTE, "trip_distance", "total_amount")

_TRIP_ENDPOINTS = ("pickup", "dropoff")
_CELL_KEYS = [*TRIP_MATCH_KEYS, "pickup_cell", "dropoff_cell"]
_CELLS_PER_BUCKET = 120

# (pickup, dropoff) offsets from a cell to the four of its eight neighbours that sort after it.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Width, in microseconds, of the slices that partition the sweep over a cell.
_SLICE_SIZE = 4096


def link_resent_trips(trips: DataFrame, tolerance_seconds: int = 30) -> DataFrame:
    """Return one row per group of two or more matching records, with its size and time range."""
    if tolerance_seconds < 1:
        raise ValueError("the tolerance must be at least one second")
    tolerance = tolerance_seconds * MICROS_PER_SECOND
    records = _assign_grid_cells(trips, tolerance)
    cells = materialize(_group_cells_into_runs(_aggregate_cells(records), tolerance))

    neighbours = materialize(_find_candidate_neighbours(cells, tolerance))
    edges = neighbours.filter("sure").select("run", "partner")
    candidates = neighbours.filter("NOT sure")
    if not candidates.isEmpty():
        edges = edges.union(_verify_candidate_pairs(candidates, records, tolerance))

    components = connected_components(edges).withColumnRenamed("node", "run")
    return (
        cells.join(components, "run", "left")
        .groupBy(*TRIP_MATCH_KEYS, coalesce("root", "run").alias("group"))
        .agg(
            from_micros(F.min("times.min_pickup")).alias("first_pickup"),
            from_micros(F.max("times.max_pickup")).alias("last_pickup"),
            from_micros(F.min("times.min_dropoff")).alias("first_dropoff"),
            F.sum("records").alias("records"),
        )
        .filter("records > 1")
        .drop("group")
    )


def _assign_grid_cells(trips: DataFrame, tolerance: int) -> DataFrame:
    """Keep records with valid match keys, convert times to microseconds and assign grid cells."""
    return (
        trips.dropna(subset=["vendor_id", *ROUTE])
        .filter(is_finite("trip_distance") & is_finite("total_amount"))
        .select(
            *TRIP_MATCH_KEYS,
            to_micros(PICKUP).alias("pickup"),
            to_micros(DROPOFF).alias("dropoff"),
        )
        .withColumns(
            {
                f"{endpoint}_cell": floor_to_interval(col(endpoint), tolerance)
                for endpoint in _TRIP_ENDPOINTS
            }
        )
    )


def _aggregate_cells(records: DataFrame) -> DataFrame:
    """Compute each cell's record count, min/max times and dropoffs of its first and last pickup."""
    times = struct(
        *(F.min(endpoint).alias(f"min_{endpoint}") for endpoint in _TRIP_ENDPOINTS),
        *(F.max(endpoint).alias(f"max_{endpoint}") for endpoint in _TRIP_ENDPOINTS),
        min_by("dropoff", "pickup").alias("dropoff_of_first"),
        max_by("dropoff", "pickup").alias("dropoff_of_last"),
    )
    return records.groupBy(*_CELL_KEYS).agg(
        count("*").alias("records"), times.alias("times")
    )


def _group_cells_into_runs(cells: DataFrame, tolerance: int) -> DataFrame:
    """Drop isolated single-record cells and give consecutive matching cells the same `run` ID."""
    bucket_width = _CELLS_PER_BUCKET * tolerance
    cell = col("pickup_cell")
    bucket = col("stretch")
    bucket_window = Window.partitionBy(*TRIP_MATCH_KEYS, "stretch").orderBy(
        "pickup_cell", "dropoff_cell"
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # For a bucket's first and last cell, assume a neighbour just across the bucket boundary.
    gap_to_previous = cell - coalesce(lag(cell).over(bucket_window), bucket - tolerance)
    gap_to_next = coalesce(lead(cell).over(bucket_window), bucket + bucket_width) - cell
    neighbour_columns = {
        "previous": lag("times").over(bucket_window),
        "nearest": least(gap_to_previous, gap_to_next),
    }
    continues_run = _is_definite_match(col("previous"), col("times"), tolerance)
    return (
        cells.withColumn("stretch", floor_to_interval(cell, bucket_width))
        .withColumns(neighbour_columns)
        .filter((col("records") > 1) | (col("nearest") <= tolerance))
        .withColumn(
            "head", when(continues_run, None).otherwise(monotonically_increasing_id())
        )
        .withColumn("run", last("head", ignorenulls=True).over(running_window))
        .select(*_CELL_KEYS, "records", "times", "run")
    )


def _find_candidate_neighbours(cells: DataFrame, tolerance: int) -> DataFrame:
    """Pair each cell with the forward neighbours it may match in a different run (`partner`).

    `across` and `up` are the neighbour's pickup and dropoff offsets. `sure` flags definite matches.
    """
    offsets_sql = ", ".join(
        f"({x * tolerance}L, {y * tolerance}L)" for x, y in _FORWARD_NEIGHBOUR_OFFSETS
    )
    shifted_neighbours = cells.selectExpr(
        *_CELL_KEYS,
        "times AS later",
        "run AS partner",
        f"inline(array({offsets_sql})) AS (across, up)",
    ).withColumns(_shift_cell(-1))
    times = col("times")
    neighbour_times = col("later")
    return (
        cells.join(shifted_neighbours, _CELL_KEYS)
        .filter("run <> partner")
        .filter(
            greatest(
                *(
                    _min_time_gap(times, neighbour_times, endpoint)
                    for endpoint in _TRIP_ENDPOINTS
                )
            )
            <= tolerance
        )
        .withColumn("sure", _is_definite_match(times, neighbour_times, tolerance))
        .select(*_CELL_KEYS, "across", "up", "run", "partner", "sure")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, records: DataFrame, tolerance: int
) -> DataFrame:
    """Return the run pairs of diagonal neighbours that have records within the tolerance.

    The later cell's records are shifted towards the earlier cell by the tolerance on both axes. A
    match exists if a record in the earlier cell dominates a shifted one, i.e. reaches or passes it
    on both axes. A sweep in descending pickup order checks this within, then across, slices.
    """
    pairs = candidates.withColumn("pair", struct(*_CELL_KEYS, "up", "run", "partner"))
    later_cells = pairs.withColumns({**_shift_cell(1), "shift": lit(tolerance)})
    pair_cells = pairs.withColumn("shift", lit(0)).unionByName(later_cells)
    adjusted_dropoff = expr("IF(pair.up > 0, dropoff, -dropoff) - shift")
    slice_window = Window.partitionBy("pair", "slice").orderBy(desc("position"))
    pair_window = Window.partitionBy("pair").orderBy(desc("slice"))
    later_slices_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lookup(
            records,
            pair_cells.select(*_CELL_KEYS, "pair", "shift"),
            _CELL_KEYS,
            "inner",
        )
        .groupBy("pair", expr("pickup - shift AS position"))
        .agg(
            F.max(when(col("shift") == 0, adjusted_dropoff)).alias("reached"),
            F.min(when(col("shift") > 0, adjusted_dropoff)).alias("needed"),
        )
        .withColumn("slice", floor_to_interval(col("position"), _SLICE_SIZE))
        .withColumn("linked", F.max("reached").over(slice_window) >= col("needed"))
        .groupBy("pair", "slice")
        .agg(F.max("reached"), F.min("needed"), bool_or("linked"))
        .toDF("pair", "slice", "reached", "needed", "linked")
        .withColumn("reached", F.max("reached").over(later_slices_window))
        .filter("linked OR reached >= needed")
        .select("pair.run", "pair.partner")
    )


def _is_definite_match(earlier: Column, later: Column, tolerance: int) -> Column:
    """Check whether two cells' `times` guarantee a match. False does not rule one out."""
    last_to_first_gap = greatest(
        F.abs(later.min_pickup - earlier.max_pickup),
        F.abs(later.dropoff_of_first - earlier.dropoff_of_last),
    )
    # If all records are within tolerance on one axis, the closest pair on the other axis decides.
    gap_bounds = (
        greatest(
            _max_time_gap(earlier, later, endpoint),
            _min_time_gap(earlier, later, other_endpoint),
        )
        for endpoint, other_endpoint in (_TRIP_ENDPOINTS, _TRIP_ENDPOINTS[::-1])
    )
    return least(last_to_first_gap, *gap_bounds) <= tolerance


def _min_time_gap(a: Column, b: Column, endpoint: str) -> Column:
    return greatest(
        a[f"min_{endpoint}"] - b[f"max_{endpoint}"],
        b[f"min_{endpoint}"] - a[f"max_{endpoint}"],
    )


def _max_time_gap(a: Column, b: Column, endpoint: str) -> Column:
    return greatest(
        a[f"max_{endpoint}"] - b[f"min_{endpoint}"],
        b[f"max_{endpoint}"] - a[f"min_{endpoint}"],
    )


def _shift_cell(direction: int) -> dict[str, Column]:
    """Return cell coordinates offset by `across` and `up`, forwards (1) or backwards (-1)."""
    return {
        "pickup_cell": col("pickup_cell") + direction * col("across"),
        "dropoff_cell": col("dropoff_cell") + direction * col("up"),
    }
