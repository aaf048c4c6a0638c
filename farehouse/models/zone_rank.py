"""Rank zones by PageRank over the graph of observed trips."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.errors import ConvergenceError
from farehouse.operators.lookup import lookup
from farehouse.reports.routes import filter_known_routes
from farehouse.schema import ROUTE
from farehouse.sources.scratch import ScratchSpace, materialize

_BATCH_COLUMN = "partition_date"
_STATE_KEYS = [_BATCH_COLUMN, "place"]
_ITERATIONS_PER_CHECKPOINT = 8

# Teleports go through a virtual state whose ID cannot collide with a zone ID. Each iteration is
# then one join and one sum, and the probabilities still add up to 1. The state's self-loop prevents
# oscillation without changing the zones' relative scores.
_TELEPORT_STATE = f"{2**40}L"
_SELF_LOOP_WEIGHT = 0.5


def rank_zones(
    trips: DataFrame,
    follow: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute each zone's PageRank score within each batch.

    `follow` is the damping factor: the probability that the random walk follows an outgoing trip.
    Otherwise, or if the zone has no outgoing trips, it teleports to a random zone. Trips are
    scanned once and aggregated to route counts. A batch has converged when no probability changes
    by more than `tolerance` between checkpoints.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be a probability below 1")
    with ScratchSpace(trips.sparkSession) as scratch:
        routes = scratch.keep(
            filter_known_routes(trips).groupBy(_BATCH_COLUMN, *ROUTE).count()
        )
        zones = scratch.keep(_aggregate_zones(routes))
        transitions = scratch.keep(_build_transitions(routes, zones, follow))
        ranks = _compute_stationary_distribution(
            transitions, follow, tolerance, max_steps, scratch
        ).join(zones, _STATE_KEYS)
        totals = ranks.groupBy(_BATCH_COLUMN).agg(F.sum("share").alias("total"))
        score_exprs = "int(place) AS location_id", "share / total AS score"
        return materialize(
            ranks.join(totals, _BATCH_COLUMN).selectExpr(
                _BATCH_COLUMN, *score_exprs, "trips_out", "trips_in"
            )
        )


def _aggregate_zones(routes: DataFrame) -> DataFrame:
    endpoints_sql = """stack(2, bigint(pu_location_id), count, 0L, bigint(do_location_id), 0L, count)
              AS (place, trips_out, trips_in)"""
    sums = (F.sum(name).alias(name) for name in ("trips_out", "trips_in"))
    return (
        routes.selectExpr(_BATCH_COLUMN, endpoints_sql).groupBy(*_STATE_KEYS).agg(*sums)
    )


def _build_transitions(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (`chance`) from each state (`place`) to each `next` one."""
    outgoing_routes = routes.selectExpr("*", "bigint(pu_location_id) AS place")
    trip_transitions = lookup(outgoing_routes, zones, _STATE_KEYS).selectExpr(
        *_STATE_KEYS,
        "bigint(do_location_id) AS next",
        f"{damping}D * count / trips_out AS chance",
    )
    zone_counts = zones.groupBy(_BATCH_COLUMN).count()
    teleport_transitions = zones.join(zone_counts, _BATCH_COLUMN).selectExpr(
        _BATCH_COLUMN,
        f"""stack(2, place, {_TELEPORT_STATE}, IF(trips_out > 0, 1 - {damping}D, 1D),
                     {_TELEPORT_STATE}, place, (1 - {_SELF_LOOP_WEIGHT}D) / count)""",
    )
    return trip_transitions.union(teleport_transitions).union(
        zone_counts.selectExpr(
            _BATCH_COLUMN, _TELEPORT_STATE, _TELEPORT_STATE, f"{_SELF_LOOP_WEIGHT}D"
        )
    )


def _compute_stationary_distribution(
    transitions: DataFrame,
    damping: float,
    tolerance: float,
    max_steps: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run power iteration, carrying converged batches forward unchanged.

    The dominant error term decays by `damping` per iteration. Every other checkpoint extrapolates
    that term to its limit, unless `damping` is so high that this could amplify the other terms.
    """
    decay = damping**_ITERATIONS_PER_CHECKPOINT
    extrapolation_factors = cycle([0, decay / (1 - decay) if decay < 0.4 else 0])
    initial_df = transitions.filter(f"place = {_TELEPORT_STATE}")
    ranks = initial_df.selectExpr(
        _BATCH_COLUMN, "next AS place", "chance AS share", "true AS moved"
    )
    for _ in range(0, max_steps, _ITERATIONS_PER_CHECKPOINT):
        active_batches = [
            row[0]
            for row in ranks.filter("moved").select(_BATCH_COLUMN).distinct().collect()
        ]
        if not active_batches:
            return ranks
        new_ranks = ranks.filter(col(_BATCH_COLUMN).isin(active_batches))
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            new_ranks = (
                new_ranks.join(transitions, _STATE_KEYS)
                .groupBy(_BATCH_COLUMN, col("next").alias("place"))
                .agg(expr("sum(share * chance) AS share"))
            )
        joined_df = ranks.selectExpr(*_STATE_KEYS, "share AS before").join(
            new_ranks, _STATE_KEYS, "left"
        )
        extrapolated_sql = f"coalesce(share + {next(extrapolation_factors)}D * (share - before), before) AS share"
        changed_sql = f"abs(share - before) > {tolerance}D AS moved"
        ranks = scratch.keep(
            joined_df.selectExpr(*_STATE_KEYS, extrapolated_sql, changed_sql),
            replacing=ranks,
        )
    raise ConvergenceError(f"the zones' shares still move after {max_steps} steps")
