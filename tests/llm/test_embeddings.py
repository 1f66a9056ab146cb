"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from partyloom.llm import embeddings, tiles
from tests.llm.support import compute_component_ids
from tests.support import collect_multiset

SCHEMA = "vec_id bigint, embedding array<float>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return, for each unit vector, a random vector whose cosine similarity to it is exactly ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_passed_filter_sets(
    code: embeddings.ProductCode, vectors: np.ndarray, min_filters: int = 24
) -> list[set[int]]:
    filter_ids, counts = code.decode(vectors, min_filters)
    return [set(ids.tolist()) for ids in np.split(filter_ids, counts.cumsum()[:-1])]


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PART_ROWS", 64)
    monkeypatch.setattr(embeddings, "WAVE_ROWS", 10_000)
    rng = np.random.default_rng(1)
    bases = units(rng.normal(size=(200, 48)))
    chain = [bases[:10]]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.965))
    cluster = make_vectors_at_cosine(rng, np.repeat(bases[10:11], 150, axis=0), 0.976)
    tight_clusters = [
        make_vectors_at_cosine(rng, np.repeat(bases[10:11], 120, axis=0), cosine)
        for cosine in (0.9995, 0.993)
    ]
    parts = [
        bases,
        *chain,
        cluster,
        cluster[:5],
        *tight_clusters,
        tight_clusters[0][:3],
    ]
    parts += [make_vectors_at_cosine(rng, bases[20:60], 0.948), 7 * bases[60:63]]
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32)

    normalized = units(vectors.astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.95
    roots = compute_component_ids(len(vectors), zip(*np.nonzero(np.triu(adjacency, 1))))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA).withColumns(
        {"node": lit(1), "links": lit(2)}
    )
    assert sorted(embeddings.find_near_duplicates(df).collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_large_cluster_is_linked_without_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    comparisons = spark.sparkContext.accumulator(0)
    original_links = embeddings._links

    def links_spy(batch: tiles.Tiles, min_cosine: float):
        comparisons.add(
            int(
                ((batch.left_end - batch.start) * (batch.end - batch.right_start)).sum()
            )
        )
        return original_links(batch, min_cosine)

    monkeypatch.setattr(embeddings, "_links", links_spy)
    cluster = make_vectors_at_cosine(
        rng, np.repeat(units(rng.normal(size=(1, 32))), 6000, axis=0), 0.998
    )
    result_df = embeddings.find_near_duplicates(
        spark.createDataFrame(enumerate(cluster.tolist()), SCHEMA)
    )
    assert collect_multiset(result_df.select("n_links", "component_id")) == {
        (5999, 0): 6000
    }
    assert comparisons.value < 6000**2 / 10


def test_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [(20, [1.0, 1.0]), (20, [1.0, 1.0]), (None, [3e38, 3e38])]
    valid_rows += [(21, [1.0, 1.0, 0.0]), (22, [-2.0]), (23, [-1.0])]
    actual = collect_multiset(
        embeddings.find_near_duplicates(
            spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], SCHEMA)
        )
    )
    assert actual == {
        (vec_id, 0, vec_id, True): 1 for vec_id in range(len(invalid_vectors))
    } | {
        (20, 2, 20, True): 2,
        (None, 2, 20, False): 1,
        (21, 0, 21, True): 1,
        (22, 1, 22, True): 1,
        (23, 1, 22, False): 1,
    }


def test_empty_input(spark):
    assert embeddings.find_near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("most_codewords", [4096, 20])
def test_list_decoding_finds_every_filter_above_threshold(monkeypatch, most_codewords):
    monkeypatch.setattr(embeddings, "_MAX_CODEWORDS", most_codewords)
    code = embeddings.ProductCode(31, 5000)
    vectors = units(np.random.default_rng(2).normal(size=(40, 31)))
    for blocks, actual in zip(
        code.products(vectors).swapaxes(0, 1),
        get_passed_filter_sets(code, vectors),
        strict=True,
    ):
        products = np.array([sum(parts) for parts in product(*blocks)])
        assert actual == set(
            np.flatnonzero(
                products >= min(code.height(12), np.sort(products)[-24])
            ).tolist()
        )


@pytest.mark.parametrize("vectors", [10**4, 10**7, 10**10])
def test_recall_at_threshold_holds_across_code_sizes(vectors):
    rng = np.random.default_rng(3)
    n_filters, min_filters = embeddings.choose_code_size(vectors, 24)
    code = embeddings.ProductCode(64, n_filters)
    bases = units(rng.normal(size=(1000, 64)))
    pairs = zip(
        get_passed_filter_sets(code, bases, min_filters),
        get_passed_filter_sets(
            code, make_vectors_at_cosine(rng, bases, 0.95), min_filters
        ),
    )
    assert sum(bool(left & right) for left, right in pairs) >= 990
