import numpy as np
import pytest

from tests.llm import by_hand
from tests.llm.corpus import collect_by_id, make_corpus, generate_text, table
from tidemark.llm.components import connected_components
from tidemark.llm.simhash import drop_near_duplicates, link_fingerprints
from tidemark.llm.vantage_tree import NeighbourSearch, level_masks


def generate_fingerprints(n, seed=0):
    """Generate a third each of uniform random points, near-duplicate chains and a dense cluster."""
    rng = np.random.default_rng(seed)

    def flip_bits(point, n_bits):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(64, n_bits, replace=False)
        )

    points = rng.integers(0, 2**64, n // 3, np.uint64).tolist()
    for _ in range(n // 3):
        points.append(flip_bits(points[-rng.integers(1, 40)], rng.integers(1, 6)))
    points += [flip_bits(points[0], rng.integers(1, 5)) for _ in range(n // 3)]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
@pytest.mark.parametrize("corpus_size", [2, 1500, 10**11])
def test_neighbour_search_matches_brute_force(max_distance, corpus_size):
    search = NeighbourSearch(
        generate_fingerprints(1500), level_masks(corpus_size), max_distance
    )
    adjacency = np.zeros((len(search.points),) * 2, bool)
    for a, b in search.pairs(search.points, max_distance):
        adjacency[a, b] = adjacency[b, a] = True
    distances = np.bitwise_count(search.points[:, None] ^ search.points)
    np.testing.assert_array_equal(adjacency, distances <= max_distance)


def test_leaf_visits_grow_slower_than_sqrt_of_point_count():
    def count_leaf_visits(n):
        points = np.random.default_rng(0).integers(0, 2**64, n, np.uint64)
        return len(
            NeighbourSearch(points, level_masks(n), 3).tree.route(points[:500], 3)[0]
        )

    assert count_leaf_visits(400_000) < 100**0.5 * count_leaf_visits(4_000)


def test_sharding_preserves_components_and_dense_cluster_yields_few_edges(spark):
    points = generate_fingerprints(3000)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = table(
        spark,
        [(value,) for value in signed_points + signed_points[:5] * 300],
        "fingerprint bigint",
    )
    edges_df = spark.createDataFrame(
        link_fingerprints(fingerprints_df, shard_size=100).toArrow()
    )
    roots = dict(connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in signed_points] == by_hand.components(
        signed_points, points
    )
    assert edges_df.count() < 3 * len(points)


def test_long_chain_forms_one_component(spark):
    edges_df = table(
        spark, [(i + 1, i) for i in range(40)] + [(-1, -1), (70, 71)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 41), 0
    ) | {71: 70}


def test_keeps_lowest_doc_id_per_near_duplicate_group(spark):
    text = generate_text(0, 3000)
    texts = {
        9: text,
        4: text.upper() + " more",
        7: text,
        2: generate_text(1, 3000),
        5: None,
        3: " ",
    }
    assert collect_by_id(drop_near_duplicates(make_corpus(spark, texts)), "doc_id") == [
        2,
        3,
        4,
    ]


def test_deduplicates_heavily_repeated_rows_without_broadcast_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(0, 50)
    other_text = generate_text(1, 50)
    rows = [(1, text)] * 300 + [(None, text)] * 300 + [(2, text), (1, other_text)]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == sorted(
        [(1, text), (1, other_text)]
    )
