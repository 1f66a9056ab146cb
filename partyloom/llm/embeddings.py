"""Near-duplicate vector detection with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if it lies in the surrounding cap. Similar vectors pass many of
the same filters. The directions form a random product code: each concatenates one codeword per block of
coordinates. The few filters that a vector passes, out of millions, can therefore be enumerated from its dot
products with a few hundred codewords. Vectors are bucketed by filter, and exact cosine similarity is computed
within each bucket.
"""

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from partyloom.llm.arrays import lengths_to_offsets, concat_ranges
from partyloom.llm.tiles import SpanningForest, Tiles, compare_in_tiles, is_crowded
from partyloom.operators.components import min_by_component
from partyloom.operators.hot_keys import KeySample
from partyloom.operators.joins import inner_join, lookup_join
from partyloom.storage.scratch import Materializer, materialize, temporary_tables

# Target average bucket size. The product code grows with the number of vectors to maintain it.
BUCKET_ROWS = 128
# Maximum rows to shuffle at once. Larger inputs run in waves, each covering only a few of each vector's filters.
WAVE_ROWS, _FILTERS_PER_WAVE = 5_000_000, 3
_MAX_CODEWORDS = 4096
_VALUES_PER_BATCH = 1 << 20
_LINKS_SCHEMA = "node bigint, other bigint, links bigint"


class ProductCode:
    """A random product code with at least ``n_filters`` directions in a space of the given ``dimensions``."""

    def __init__(self, dimensions: int, n_filters: int, seed: int = 0) -> None:
        self.blocks = max(2, math.ceil(math.log(max(n_filters, 2), _MAX_CODEWORDS)))
        self.codewords = max(8, math.ceil(n_filters ** (1 / self.blocks)))
        block_size = -(-dimensions // self.blocks)
        rng = np.random.default_rng([seed, dimensions])
        # A random rotation spreads each vector's norm evenly across blocks, regardless of the data distribution.
        self._rotation = np.linalg.qr(
            rng.normal(size=(self.blocks * block_size, dimensions))
        )[0].T
        codebooks = rng.normal(size=(self.blocks, block_size, self.codewords))
        self._words = (
            codebooks
            / np.linalg.norm(codebooks, axis=1, keepdims=True)
            / math.sqrt(self.blocks)
        )

    def products(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector block with each codeword. A filter's dot product sums over blocks."""
        return (unit_vectors @ self._rotation).reshape(
            len(unit_vectors), self.blocks, -1
        ).swapaxes(0, 1) @ self._words

    def height(self, filters_per_vector: float) -> float:
        """Return the dot product threshold at which a random vector passes about ``filters_per_vector`` filters."""
        pass_rate = min(filters_per_vector / self.codewords**self.blocks, 0.5)
        return -NormalDist().inv_cdf(pass_rate) / math.sqrt(self._rotation.shape[1])

    def decode(
        self, unit_vectors: np.ndarray, min_filters: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all filters that each vector passes, in ascending order, and the count per vector.

        For a vector that is far from all directions, the threshold is lowered until it passes ``min_filters``.
        """
        products = self.products(unit_vectors)
        order = np.argsort(-products, axis=2)
        products = np.take_along_axis(products, order, axis=2)
        top_sums = products[0, :, :min_filters]
        for block in products[1:]:
            sums = (top_sums[:, :, None] + block[:, None, :min_filters]).reshape(
                len(unit_vectors), -1
            )
            top_sums = np.sort(sums, axis=1)[:, -min_filters:]
        threshold = np.minimum(top_sums[:, 0], self.height(min_filters / 2)) - 1e-12

        # Prune the search: extend a prefix only if the best codewords of the remaining blocks can still reach the threshold.
        row = np.arange(len(unit_vectors))
        code = np.zeros(len(unit_vectors), np.int64)
        for block_index, block in enumerate(products):
            min_product = threshold - products[block_index + 1 :, row, 0].sum(axis=0)
            sorted_keys = (4 * np.arange(len(unit_vectors))[:, None] - block).ravel()
            counts = (
                sorted_keys.searchsorted(
                    4 * row - min_product.clip(-1, 1), side="right"
                )
                - row * self.codewords
            )
            indices = concat_ranges(row * self.codewords, counts)
            code = (
                np.repeat(code, counts) * self.codewords
                + order[block_index].ravel()[indices]
            )
            row = np.repeat(row, counts)
            threshold = np.repeat(threshold, counts) - block.ravel()[indices] - 1e-9
        return code[np.lexsort((code, row))], np.bincount(
            row, minlength=len(unit_vectors)
        )


def choose_code_size(n_vectors: int, min_filters: int) -> tuple[int, int]:
    """Return the total number of filters and the minimum filters per vector for a dataset of ``n_vectors``.

    A larger code has narrower caps, which separate similar vectors more often. To maintain recall above a million
    vectors, the number of filters per vector grows as a small power of ``n_vectors``.
    """
    filters_per_vector = round(min_filters * max(n_vectors / 1e6, 1) ** 0.125)
    return n_vectors * filters_per_vector // BUCKET_ROWS, filters_per_vector


def find_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, min_filters: int = 24
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is the row's own id).
    There are no false positives. A pair is missed only if it shares no filter; with the defaults, the miss rate is
    below 1% at the threshold and negligible above 0.97. A lower ``min_cosine`` needs a higher ``min_filters``, and
    each vector is shuffled about that many times.

    Identical vectors are deduplicated before the search and are always linked, as are duplicate rows. A vector that
    is null, empty or zero, or has a null or non-finite element, is never linked; nor are vectors of different
    dimensions. A row with a null id is linked normally, but is kept only if all ids in its component are null.
    """
    embedding = col("embedding")
    # NaN sorts after all numbers, and null elements sort before them.
    sorted_values = sort_array(embedding)
    min_value = get(sorted_values, 0)
    max_value = array_max(embedding)
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    node = when(is_valid, xxhash64(embedding)).alias("node")
    rows = vectors.select(col("vec_id").cast("bigint").alias("vec_id"), node, embedding)
    ids = materialize(rows.select("vec_id", "node"), "vectors")
    n_vectors = ids.agg(approx_count_distinct("node")).first()[0]
    n_filters, filters_per_vector = choose_code_size(n_vectors, min_filters)

    with temporary_tables(vectors.sparkSession) as checkpoint:
        distinct = rows.dropna(subset="node").groupBy("node", "embedding")
        distinct = distinct.agg(
            F.min("vec_id").alias("value"), count("*").alias("copies")
        )
        schema = distinct.withColumn("filters", lit(None).cast("array<bigint>")).schema
        distinct = checkpoint(
            distinct.mapInArrow(
                lambda batches: _assign_filters(batches, n_filters, filters_per_vector),
                schema,
            )
        )
        cliques = checkpoint(_find_cliques(distinct, min_cosine, checkpoint))
        distinct = distinct.join(cliques, "node", "left")
        links = _search_buckets(
            distinct, n_vectors, filters_per_vector, min_cosine, checkpoint
        )
        edges = links.select("node", "other").union(cliques.select("node", "clique"))
        n_links = coalesce("links", lit(0)) + coalesce("clique_rows", "copies") - 1
        components = (
            distinct.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(min_by_component(distinct, edges, checkpoint), "node", "left")
            .select(
                "node",
                n_links.alias("n_links"),
                coalesce("least", "value").alias("root"),
            )
        )
        components = materialize(components.filter(col("n_links") > 0), "components")

    component_id = coalesce("root", "vec_id")
    return lookup_join(ids, components, ["node"], KeySample(ids, ["vec_id"])).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_buckets(
    distinct: DataFrame,
    n_vectors: int,
    filters_per_vector: int,
    min_cosine: float,
    checkpoint: Materializer,
) -> DataFrame:
    """Compute ``_links`` for all buckets. Large inputs run in waves, each freeing its shuffle data before the next."""
    members = distinct.select(
        "*", posexplode("filters").alias("place", "bucket")
    ).select(
        "bucket",
        "node",
        "clique",
        "copies",
        "embedding",
        F.slice("filters", 1, col("place")).alias("earlier"),
    )
    n_waves = (
        min(
            n_vectors * filters_per_vector // WAVE_ROWS,
            filters_per_vector // _FILTERS_PER_WAVE,
        )
        + 1
    )

    def run_wave(wave_index: int) -> DataFrame:
        wave_members = members.filter(
            pmod(F.hash("bucket"), lit(n_waves)) == wave_index
        )
        links = compare_in_tiles(
            wave_members,
            n_vectors * filters_per_vector // n_waves,
            lambda tiles: _links(tiles, min_cosine),
            _LINKS_SCHEMA,
            checkpoint,
        )
        return checkpoint(
            links.groupBy("node", "other").agg(F.sum("links").alias("links"))
        )

    return reduce(DataFrame.union, map(run_wave, range(n_waves)))


def _find_cliques(
    distinct: DataFrame, min_cosine: float, checkpoint: Materializer
) -> DataFrame:
    """Link vectors in oversized buckets without pairwise comparison, returning ``node``, ``clique`` and ``clique_rows``.

    The minimum node of each such bucket is a candidate centre. Each vector is assigned to the lowest-id candidate
    within half the threshold angle. By the triangle inequality, all vectors that share a centre are within the
    threshold angle of each other.
    """
    members = distinct.select("node", explode("filters").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.min("node").alias("clique"), count("*").alias("rows")
    )
    centres = checkpoint(centres.filter(is_crowded(col("rows"))))
    candidates = (
        inner_join(members, centres, ["bucket"], KeySample(members, ["node"]))
        .select("node", "clique")
        .distinct()
    )
    candidates = inner_join(
        candidates, distinct.select("node", "embedding", "copies"), ["node"]
    )
    centres = distinct.selectExpr("node AS clique", "embedding AS centre").join(
        centres, "clique", "semi"
    )
    norm_product = sqrt(_dot("embedding", "embedding") * _dot("centre", "centre"))
    cosine = try_divide(_dot("embedding", "centre"), norm_product)
    matches = inner_join(candidates, centres, ["clique"]).filter(
        cosine.between(math.sqrt((1 + min_cosine) / 2) + 1e-9, 2)
    )
    assignments = checkpoint(
        matches.groupBy("node", "copies").agg(F.min("clique").alias("clique"))
    )
    sizes = assignments.groupBy("clique").agg(F.sum("copies").alias("clique_rows"))
    return inner_join(
        assignments, sizes, ["clique"], KeySample(assignments, ["node"])
    ).drop("copies")


def _dot(first: str, second: str) -> Column:
    products = zip_with(first, second, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _assign_filters(
    batches: Iterator[pa.RecordBatch], n_filters: int, min_filters: int
) -> Iterator[pa.RecordBatch]:
    code_cache: dict[int, ProductCode] = {}
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            if dimensions not in code_cache:
                code_cache = {dimensions: ProductCode(dimensions, n_filters)}
            code, group = code_cache[dimensions], batch.filter(lengths == dimensions)
            chunk_size = max(
                _VALUES_PER_BATCH
                // max(dimensions, code.blocks * code.codewords, min_filters**2),
                1,
            )
            for chunk in (
                group.slice(start, chunk_size)
                for start in range(0, group.num_rows, chunk_size)
            ):
                filter_ids, counts = code.decode(
                    _l2_normalize(chunk["embedding"]).reshape(-1, dimensions),
                    min_filters,
                )
                # Encode the dimension in the filter id so that vectors of different dimensions use separate buckets.
                filter_ids = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), filter_ids + (dimensions << 44)
                )
                yield chunk.append_column("filters", filter_ids)


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    """Scale each vector to unit L2 norm and return all values as one flat array."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    return values / np.repeat(
        np.sqrt(np.add.reduceat(values * values, starts)), lengths
    )


def _links(tiles: Tiles, min_cosine: float) -> pa.Table:
    """Return each linked ``node``, its spanning tree root ``other``, and its number of ``links`` outside its clique."""
    embeddings, earlier_filters = (
        tiles.rows[name].combine_chunks() for name in ("embedding", "earlier")
    )
    unit_vectors = _l2_normalize(embeddings)
    offsets = lengths_to_offsets(embeddings.value_lengths().to_numpy())
    forest = SpanningForest(tiles.rows["node"].to_numpy())
    copies = tiles.rows["copies"].to_numpy()
    clique = tiles.rows["clique"].fill_null(tiles.rows["node"]).to_numpy()
    link_counts = np.zeros(len(forest.nodes), np.int64)
    for start, left_end, right_start, end in zip(
        tiles.start, tiles.left_end, tiles.right_start, tiles.end
    ):
        tile = unit_vectors[offsets[start] : offsets[end]].reshape(end - start, -1)
        left, right = np.nonzero(
            tile[: left_end - start] @ tile[right_start - start :].T >= min_cosine
        )
        left, right = left + start, right + right_start
        if (is_candidate := (left < right) & (clique[left] != clique[right])).any():
            left, right = _deduplicate_pairs(
                left[is_candidate], right[is_candidate], earlier_filters
            )
            forest.link(left, right)
            np.add.at(link_counts, forest.place[left], copies[right])
            np.add.at(link_counts, forest.place[right], copies[left])
    return pa.table(
        {"node": forest.nodes, "other": forest.roots(), "links": link_counts}
    ).filter(link_counts > 0)


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, earlier_filters: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop row pairs that share any of their ``earlier_filters``, so that each pair is counted in exactly one bucket."""
    first = left.min()
    filter_lists = earlier_filters.slice(first, right.max() + 1 - first)
    _, column, counts = np.unique(
        filter_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    row = np.repeat(
        np.arange(len(filter_lists)), filter_lists.value_lengths().to_numpy()
    )
    is_shared = counts > 1
    incidence = np.zeros((len(filter_lists), is_shared.sum()), np.float32)
    incidence[
        row[is_shared[column]], (is_shared.cumsum() - 1)[column[is_shared[column]]]
    ] = 1
    is_new = (incidence @ incidence.T)[left - first, right - first] == 0
    return left[is_new], right[is_new]
