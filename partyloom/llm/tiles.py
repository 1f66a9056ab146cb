"""Pairwise comparison of rows within each bucket, with bounded task size regardless of bucket skew.

An oversized bucket is hash-partitioned into blocks. Each block forms a tile with itself and with every other block,
so a pair of rows appears in exactly one tile of its bucket. Tiles are distributed across the cluster, and small ones
are passed to Python in batches. Pairs exist only inside a task, which returns per-row results.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from partyloom.llm.arrays import run_bounds
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import lookup_join
from partyloom.storage.scratch import Materializer

PART_ROWS = 512
GROUP_ROWS = 4096


@dataclass(frozen=True)
class Tiles:
    """Sorted ``rows`` with each tile's left range ``[start, left_end)`` and right range ``[right_start, end)``.

    Each left row should be compared with every right row after it. In a single-block tile the ranges are identical.
    """

    rows: pa.Table
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def is_crowded(row_count: Column) -> Column:
    """Return whether a bucket with ``row_count`` rows must be split into blocks."""
    return row_count > PART_ROWS


def compare_in_tiles(
    members: DataFrame,
    row_count: int,
    compare: Callable[[Tiles], pa.Table],
    schema: str,
    materializer: Materializer,
) -> DataFrame:
    """Apply ``compare`` to all tiles of ``members``, which has about ``row_count`` rows with ``bucket`` and ``node``.

    Rows with the same non-null ``clique`` are already connected. The largest clique (the core) of an oversized bucket
    gets its own blocks, paired only with non-core blocks, so large sets of near-duplicates take linear time.
    """
    clique_size = when(col("clique").isNotNull(), col("count"))
    bucket_sizes = (
        members.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("rows"),
            max_by("clique", clique_size).alias("core"),
            F.max(clique_size).alias("most"),
        )
    )
    oversized = bucket_sizes.filter(is_crowded(col("rows"))).selectExpr(
        "bucket",
        "core",
        f"ceil(coalesce(most, 0) / {PART_ROWS}) AS core_parts",
        f"ceil((rows - coalesce(most, 0)) / {PART_ROWS}) AS loose_parts",
    )
    oversized = materializer(oversized)
    n_copies = (
        oversized.agg(
            expr(f"sum(loose_parts * (loose_parts + 2 * core_parts)) * {PART_ROWS}")
        ).first()[0]
        or 0
    )
    n_groups = (row_count + n_copies) // GROUP_ROWS + 1

    n_non_core = coalesce("loose_parts", lit(1))
    is_core = col("clique") == col("core")
    n_blocks = n_non_core + coalesce("core_parts", lit(0))
    node_hash = xxhash64("node")
    other_block = col("partner")
    block = when(is_core, n_non_core + pmod(node_hash, col("core_parts"))).otherwise(
        pmod(node_hash, n_non_core)
    )
    tiles_per_row = when(is_core, n_non_core).otherwise(n_blocks)
    tiled_rows = (
        lookup_join(
            members,
            oversized,
            ["bucket"],
            KeySample(members.select("bucket", "node"), ["node"]),
        )
        .withColumn(
            "partner",
            explode(when(tiles_per_row > 0, sequence(lit(0), tiles_per_row - 1))),
        )
        .withColumn(
            "tile", least(block, other_block) * n_blocks + greatest(block, other_block)
        )
        .select(
            *members.columns,
            "tile",
            signum(block - other_block).cast("tinyint").alias("side"),
        )
        .withColumn("group", pmod(xxhash64("bucket", "tile"), lit(n_groups)))
    )
    return tiled_rows.groupBy("group").applyInArrow(
        lambda group: compare(_build_tiles(group)), schema
    )


def _build_tiles(group: pa.Table) -> Tiles:
    rows = group.sort_by(
        [(name, "ascending") for name in ("bucket", "tile", "side", "node")]
    )
    bounds = run_bounds(rows["bucket"].to_numpy(), rows["tile"].to_numpy())
    side = rows["side"].to_numpy()
    start, end = bounds[:-1], bounds[1:]
    n_left, n_right = (
        np.add.reduceat(mask, start, dtype=np.int64) for mask in (side <= 0, side >= 0)
    )
    return Tiles(rows, start, start + n_left, end - n_right, end)


class SpanningForest:
    """Union-find over the ``nodes`` of a set of rows, keeping only the edges needed for connectivity."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.place = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self.place[left_rows]
        right = self.place[right_rows]
        while (disconnected := self._root[left] != self._root[right]).any():
            left = self._root[left[disconnected]]
            right = self._root[right[disconnected]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._root, grandparents := self._root[self._root]
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in the connected component of each of the distinct ``nodes``."""
        return self.nodes[self._root]
