"""Data mixing with source weights that change over the course of training.

Each source has a weight schedule over training progress. Its integral sets the source's share of
the word budget, and its cumulative integral is the demand: the number of words required from the
source so far. A source's documents are sorted in a seeded random order, and each is scheduled at the
position where demand reaches its midpoint. Sorting by that position gives the curriculum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from tripline.llm.texts import WORD_PATTERN
from tripline.operators.frames import (
    checkpoint,
    checkpoint_with_metrics,
    collect_bounded,
    create_local_df,
)
from tripline.operators.joins import lookup_join
from tripline.operators.ordering import with_exclusive_prefix_sum

# (progress from 0 to 1, weight) points. Weights are linearly interpolated between points and constant beyond them.
Schedule = Sequence[tuple[float, float]]
# Takes all sources in code point order, nulls last, and returns a schedule for each.
Curriculum = Callable[[Sequence[str | None]], Sequence[Schedule]]

MAX_SOURCES = 50_000
# Keys with more uses than this are salted so that their join is spread across several tasks.
USES_PER_TASK = 10_000
_STEPS = 64
_BALANCING_ROUNDS = 200


def _compute_step_weights(schedule: Schedule) -> np.ndarray:
    """Compute the exact integral of a schedule over each step of training."""
    progress, weights = np.array(sorted(schedule), float).reshape(-1, 2).T
    if not len(weights) or not np.isfinite(weights).all() or weights.min() < 0:
        raise ValueError(
            f"a schedule needs finite weights of 0 or more, not {schedule}"
        )
    grid = np.linspace(0, 1, _STEPS + 1)
    points = np.union1d(grid, progress.clip(0, 1))
    heights = np.interp(points, progress, weights)
    areas = np.diff(points) * (heights[:-1] + heights[1:]) / 2
    return np.add.reduceat(areas, np.searchsorted(points, grid[:-1]))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = is_active & (shares > caps)
        if not exceeds_cap.any():
            break
        shares[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return shares


def _cumulative_demand(step_weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each source's cumulative word demand by step, scaled to end at its target and equalize step totals."""
    demand = step_weights.copy()
    for _ in range(_BALANCING_ROUNDS):
        demand /= np.maximum(demand.sum(axis=0), 1e-300)
        demand = (
            demand
            / np.maximum(demand.sum(axis=1, keepdims=True), 1e-300)
            * targets[:, None]
        )
    cumulative = np.minimum(np.cumsum(demand, axis=1), targets[:, None])
    return np.column_stack([np.zeros(len(targets)), cumulative[:, :-1], targets])


def _document_key(seed: int) -> Column:
    """Return a seeded hash of a document's identifying columns, also used as a random sort key within a source."""
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")


def _training_progress(demand: Column, word_offset: Column) -> Column:
    """Invert cumulative demand to get the training progress at which it reaches ``word_offset``."""
    step = (
        array_size(F.filter(demand, lambda step_start: step_start <= word_offset)) - 1
    )
    return (
        step + (word_offset - demand[step]) / (demand[step + 1] - demand[step])
    ) / _STEPS


def plan_mix(
    docs_df: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times and at which training positions each document is used.

    The total budget is ``budget`` times the corpus word count, and each source is capped at ``max_epochs``
    times its own. Documents are never split, so a source misses its target by at most half a document.
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``key`` and
    ``positions``, which holds one word offset from the start of training per use.

    A null source is treated like any other. Null or empty text has size 0 and is not used. Duplicate
    rows count as separate documents, and text is never truncated. Empty input produces empty
    output; more than ``MAX_SOURCES`` sources raises an error.
    """
    doc_sizes_df = checkpoint(
        docs_df.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
            _document_key(seed).alias("key"),
            monotonically_increasing_id().alias("tie"),
        )
    )
    words_by_source = dict(
        collect_bounded(
            doc_sizes_df.groupBy("source").sum("size"), "sources", MAX_SOURCES
        )
    )
    names = sorted(words_by_source, key=lambda name: (name is None, name))
    sizes = np.array([words_by_source[name] for name in names], np.int64)
    step_weights = np.array(
        [_compute_step_weights(schedule) for schedule in curriculum(names)]
    ).reshape(len(names), _STEPS)
    targets = allocate_capped_shares(
        budget * sizes.sum(), step_weights.sum(axis=1), max_epochs * sizes
    )
    demand = _cumulative_demand(step_weights, targets)
    sources_df = create_local_df(
        docs_df.sparkSession,
        zip(
            names,
            sizes.tolist(),
            (np.cumsum(sizes) - sizes).tolist(),
            targets.tolist(),
            demand.tolist(),
        ),
        "name string, source_size long, source_start long, target double, demand array<double>",
    )

    offsets_df = with_exclusive_prefix_sum(
        doc_sizes_df, [asc_nulls_last("source"), "key", "tie"], "size", "before"
    )
    midpoint = col("before") - col("source_start") + col("size") / 2
    epoch_midpoints = F.filter(
        array(
            *(
                midpoint + epoch * col("source_size")
                for epoch in range(math.ceil(max_epochs))
            )
        ),
        lambda word_offset: (word_offset < col("target")) & (col("size") > 0),
    )
    positions = transform(
        epoch_midpoints,
        lambda word_offset: _training_progress(col("demand"), word_offset)
        * float(targets.sum()),
    )
    return offsets_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * array_size(epoch_midpoints)).alias("taken"),
        "source",
        "key",
        positions.alias("positions"),
    )


def _join_skewed_keys(
    positions_df: DataFrame, keyed_docs_df: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    """Join the positions of hot keys to their documents with a salted join, using ``shares`` salts per key."""
    hot_docs_df = lookup_join(
        keyed_docs_df, hot_keys_df, ["key"], "inner"
    ).dropDuplicates(["key"])
    salted_positions_df = lookup_join(
        positions_df, hot_keys_df, ["key"], "inner"
    ).selectExpr("key", "position", "pmod(hash(position), shares) AS share")
    return (
        hot_docs_df.selectExpr(
            "key", "document", "explode(sequence(0, shares - 1)) AS share"
        )
        .join(salted_positions_df.hint("merge"), ["key", "share"])
        .drop("share")
    )


def mix_documents(
    docs_df: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    uses_per_task: int = USES_PER_TASK,
) -> DataFrame:
    """Return the documents selected by ``plan_mix``, one row per use, range-sorted into training order.

    Rows with the same ``doc_id``, ``source`` and ``text`` are interchangeable. Ties in position are broken by
    a seeded hash of those columns. Null and empty texts are dropped, and empty input produces empty output.
    """
    plan_df = plan_mix(docs_df, curriculum, budget, max_epochs, seed)
    positions_df = checkpoint(
        plan_df.select("key", explode("positions").alias("position"))
    )
    salt_counts_df = positions_df.groupBy("key").agg(
        ceil(count("*") / uses_per_task).alias("shares")
    )
    hot_keys_df, metrics = checkpoint_with_metrics(
        salt_counts_df.where("shares > 1"), keys="count(*)"
    )
    keyed_docs_df = docs_df.select(
        _document_key(seed).alias("key"), struct("*").alias("document")
    )

    non_skewed_df = (
        lookup_join(positions_df, hot_keys_df, ["key"], "left_anti")
        if metrics["keys"]
        else positions_df
    )
    # Duplicate rows already have their own positions under one key, so deduplicate to avoid join fan-out.
    scheduled_df = keyed_docs_df.dropDuplicates(["key"]).join(
        non_skewed_df.hint("merge"), "key"
    )
    if metrics["keys"]:
        scheduled_df = scheduled_df.unionByName(
            _join_skewed_keys(positions_df, keyed_docs_df, hot_keys_df)
        )
    return scheduled_df.orderBy("position", "key").select("document.*")
