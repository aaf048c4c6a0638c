"""Mix sources to target weights using balanced sampling.

A source's target sets the expected number of copies of each of its documents. The integer part is
guaranteed. The fractional part is sampled with the cube method (Deville and Tillé, 2004). In the
flight phase, inclusion probabilities follow a random walk that preserves the source's expected word
and document counts, until at most two remain fractional. The landing phase rounds those to get as
close to the target as possible.

Large sources run the flight phase in blocks. Each block's remaining fractional probabilities are
merged with those of other blocks for another round, so no task holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from farehouse.llm.rows import digest, lookup_rows_by_key, with_positions
from farehouse.operators.lookup import lookup
from farehouse.sources.scratch import ScratchSpace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROUNDING_TOLERANCE = 1e-12


def assign_cyclic_weights(
    documents_df: DataFrame, pattern: Sequence[float]
) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    sources_df = documents_df.select("source").distinct().withColumn("all", lit(0))
    pattern_idx = (col("position") % len(pattern)).cast("int")
    weight = get(lit([float(weight) for weight in pattern]), pattern_idx)
    ranked_df = with_positions(sources_df, "all", [asc_nulls_last("source")])
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    documents_df: DataFrame,
    weights_df: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    rows_per_block: int = 1_000,
) -> DataFrame:
    """Compute how many `copies` to sample of each row of `doc_id`, `source` and `text`.

    `budget` times the total word count is allocated across sources according to `weights_df`, a
    table of `source` and `weight`. Each target is capped at `max_repeats` times the source's size,
    and the excess is redistributed to the other sources by weight. The result has `doc_id`, `size`
    (word count), `source_size`, `target`, `taken` (word count across all copies), `copies`,
    `source`, and `key`, the join key used by `apply_mix`. A source's total `taken` is within half
    a document of its target.

    The result is deterministic for the same rows and seed, regardless of order or partitioning. A
    null text has size 0, and null sources and ids are treated as ordinary values. A source with no
    words or no weight gets no copies. Duplicate rows are sampled individually. Other columns are
    ignored, and empty input produces empty output.
    """
    if rows_per_block < 4:
        raise ValueError("a block must hold at least four rows")
    word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_repeats))
    with ScratchSpace(documents_df.sparkSession) as scratch:
        doc_sizes_df = scratch.keep(
            documents_df.select(
                "doc_id", "source", word_count.alias("size"), _row_key().alias("key")
            )
        )
        totals_df = doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / rows_per_block).alias("blocks"),
        )
        weights_df = weights_df.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources_df = scratch.keep(
            lookup(totals_df, weights_df, ["source"], nulls_match=True).fillna(
                {"weight": 0.0}
            )
        )
        targets_df = sources_df.withColumn(
            "target", _target_word_count(sources_df, budget, max_repeats)
        )
        candidates_df = lookup(
            doc_sizes_df, targets_df.drop("weight"), ["source"], nulls_match=True
        ).withColumns(
            {
                "certain": floor(rate),
                "chance": rate % 1,
                "draw": xxhash64(lit(seed), "key"),
            }
        )
        max_blocks = sources_df.agg(F.max("blocks")).first()[0] or 1
        rounded_df = _round_probabilities(
            candidates_df, max_blocks, rows_per_block // 2, scratch
        )
        copies = col("certain") + col("chance").cast("bigint")
        return materialize(
            rounded_df.withColumns(
                {"copies": copies, "taken": copies * col("size")}
            ).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "source",
                "key",
            )
        )


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each document, with all its columns, as many times as `plan_df` specifies.

    If several rows share `doc_id`, `source` and `text`, one of them is used for all their copies.
    """
    sampled_df = lookup_rows_by_key(
        documents_df,
        _row_key(),
        plan_df.filter(col("copies") > 0).select("key", "copies"),
    )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, preserving their sum and size-weighted sum.

    Each step is unbiased, so every probability keeps its expected value.
    """
    probs, size_list, active = probabilities.tolist(), sizes.tolist(), []
    for next_idx, draw in enumerate(rng.random(len(probs)).tolist()):
        active = [i for i in (*active, next_idx) if 0 < probs[i] < 1]
        if len(active) < 3:
            continue
        a, b, c = (size_list[i] for i in active)
        # The cross product of (a, b, c) and (1, 1, 1) is orthogonal to both constraint vectors.
        direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
        updates = [(i, slope) for i, slope in zip(active, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in updates)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in updates)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in updates:
            new_prob = probs[i] + step * slope
            probs[i] = (
                new_prob
                if _ROUNDING_TOLERANCE < new_prob < 1 - _ROUNDING_TOLERANCE
                else round(new_prob)
            )
    return np.array(probs, np.float64)


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few fractional probabilities, minimising word count, then document count error."""
    fractional_idx = np.flatnonzero((probabilities > 0) & (probabilities < 1))

    def rounding_error(candidate: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(candidate) - probabilities[fractional_idx]
        return abs(delta @ sizes[fractional_idx]), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[fractional_idx] = min(
        product((0.0, 1.0), repeat=len(fractional_idx)), key=rounding_error
    )
    return rounded


def _row_key() -> Column:
    return digest("doc_id", "source", "text")


def _target_word_count(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> Column:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the sources below their cap absorb the excess.
    """
    cap = (max_repeats * col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return least(col("weight") * words_per_weight, cap)
        words_per_weight = next_estimate


def _round_probabilities(
    candidates_df: DataFrame, max_blocks: int, fan_in: int, scratch: ScratchSpace
) -> DataFrame:
    """Round every `chance` to 0 or 1. Each pass merges the unresolved rows of `fan_in` blocks."""
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved_dfs = []
    while True:
        blocks_df = candidates_df.withColumn("block", pmod("draw", "blocks"))
        schema = blocks_df.schema.toNullable()
        updated_df = blocks_df.groupBy("source", "block").applyInArrow(
            _run_block_flight_phase, schema
        )
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, resolved_dfs, updated_df)
        updated_df = scratch.keep(updated_df)
        resolved_dfs.append(updated_df.filter(~is_fractional))
        candidates_df = updated_df.filter(is_fractional).withColumn(
            "blocks", ceil(col("blocks") / fan_in)
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    sizes = block["size"].to_numpy()
    draws = block["draw"].to_numpy()
    # A long document's probability changes little per step. Process long documents first so that
    # they rarely remain for the landing phase.
    order = np.lexsort((draws, sizes <= np.quantile(sizes, 0.8)))
    block, sizes = block.take(order), sizes[order]
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([int(draws.min()) % 2**64, num_blocks])
    probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if num_blocks == 1:
        probabilities = run_landing_phase(probabilities, sizes)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
