"""Mix the sources of a corpus to target weights by balanced sampling."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import slice_by_group, map_groups
from tenderlake.llm.corpus import row_key, take_rows, text_or_empty, word_count
from tenderlake.llm.cube import CONSTRAINTS, draw, fly
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weigher = Callable[[DataFrame], DataFrame]

MAX_REPEATS = 3
BLOCK_ROWS = 2_000


def named_weights(weights: Mapping[str | None, float]) -> Weigher:
    """Assign weights by source name. Unlisted sources get weight zero."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weigher:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = OrderedGroups.of(sources, [], [F.col("source").isNull(), "source"])
        weight = F.lit([*map(float, weights)])[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return (
            ordered.sum_before(turn=F.lit(1))
            .rows.withColumn("weight", weight)
            .drop("turn")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weigher: Weigher,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the corpus word count is allocated to the sources by weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed. Returns,
    for every row, ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``,
    the sampled word count ``taken``, ``source``, the number of ``copies`` and the row's ``key``.

    A document's expected number of copies is target / source_size. It always gets the integer
    part, and the cube method samples the fractional part, balancing each source's word and
    document counts. The flight phase runs on blocks of about ``block_rows`` per source. Undecided
    rows are merged for further rounds, and only a source's last two are rounded, so its sampled
    word count is within half a document of the target. The result is deterministic for the same
    rows and ``seed``, regardless of partitioning.

    Null is treated as its own source. A null text has zero words, and a source with no words is
    not sampled. Rows with duplicate or null ids are sampled individually. Empty input gives an
    empty result.
    """
    if block_rows < 2 * CONSTRAINTS:
        raise ValueError("a block must hold what two blocks leave undecided")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize(docs.select(row_key("source").alias("key"), "source", size))
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    sources = _with_targets(materialize(weigher(sources)), budget, max_repeats)
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    block = F.pmod(F.xxhash64("key", F.lit(seed)), "blocks")
    units = skew_join(doc_sizes, sources, ["source"]).withColumns(
        {"copies": rate, "block": block}
    )

    decided = []
    merge_factor = block_rows // CONSTRAINTS
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    while max_blocks > 1:
        flight_result = materialize(_run_flight_phase(units, seed))
        decided.append(flight_result.where("copies = floor(copies)"))
        units = flight_result.where("copies > floor(copies)").withColumns(
            {
                "block": F.floor(F.col("block") / merge_factor),
                "blocks": F.ceil(F.col("blocks") / merge_factor),
            }
        )
        max_blocks /= merge_factor
    decided.append(_run_flight_phase(units, seed))

    copies = F.col("copies").cast("int")
    sampled_words = (F.col("size") * copies).alias("taken")
    return reduce(DataFrame.unionByName, decided).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies,
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count in ``plan``, which must be the full plan for ``docs``."""
    return take_rows(docs, plan, row_key("source"), copies=F.sum("copies"))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, so uncapped sources absorb the excess."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        new_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = new_scale


def _run_flight_phase(units: DataFrame, seed: int) -> DataFrame:
    block_seed = F.xxhash64(
        "source", F.isnull("source"), "blocks", "block", F.lit(seed)
    )
    units = units.withColumn("flight", block_seed)
    return map_groups(
        units, ["flight"], _balance_blocks, units.schema, order=[F.desc("size"), "key"]
    )


def _balance_blocks(units: pa.Table) -> pa.Table:
    """Run the flight phase on each block, plus the landing phase for single-block sources."""
    probabilities, base_copies = np.modf(units["copies"].to_numpy())
    sizes = units["size"].to_numpy().astype(float)
    seeds = units["flight"].to_numpy().view(np.uint64)
    block_counts = units["blocks"].to_numpy()
    for rows in slice_by_group(units, ["flight"]):
        sampler = draw if block_counts[rows.start] == 1 else fly
        rng = np.random.default_rng(seeds[rows.start])
        probabilities[rows] = sampler(probabilities[rows], sizes[rows], rng)
    return units.set_column(
        units.column_names.index("copies"),
        "copies",
        pa.array(base_copies + probabilities),
    )
