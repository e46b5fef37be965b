import numpy as np

from duebook.llm.neighbours import build_index, find_nearest_neighbours
from duebook.llm.queries import embedding_neighbours, read_table
from duebook.llm.routing import partition_graph, build_knn_graph
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, frame, rows_of

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, *rows):
    return with_clashing_columns(
        frame(spark, "vec_id LONG, embedding ARRAY<DOUBLE>", *rows)
    )


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 24))[np.arange(n_rows) % 16] + rng.normal(
        0, 0.3, (n_rows, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_neighbours(points, query_ids):
    norms = np.linalg.norm(points, axis=1)
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6].tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest[:5], 1)
        )


def recall(actual, ground_truth):
    true_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(
        true_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(true_pairs)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(1600))
    labels = partition_graph(graph, 8, np.random.default_rng(0))
    assert 180 <= np.bincount(labels).min() <= np.bincount(labels).max() <= 220
    assert (labels[graph] != labels[:, None]).mean() < 0.1


def test_recall_is_high_with_few_probes_and_reported_accurately(spark):
    points = generate_clustered_vectors(2000)
    vectors = make_vectors_df(spark, *enumerate(points.tolist()))
    index = build_index(vectors, sample_rows=1000)
    queries = vectors.filter("vec_id % 21 = 0")

    recall_curve = index.recall_by_probes(queries, 5)
    actual = rows_of(index.search(queries, 5, probes=4), *RESULT_COLUMNS)

    assert (len(index.sizes), index.sizes.sum(), recall_curve[-1]) == (31, 2000, 1)
    assert (
        recall(actual, brute_force_neighbours(points, range(0, 2000, 21)))
        == recall_curve[3]
        >= 0.95
    )


def test_candidates_per_query_stay_stable_when_row_count_quadruples(spark):
    rng = np.random.default_rng(1)
    candidates_per_query = []
    for n_rows in (3000, 12_000):
        topics = rng.normal(size=(8, 24))[np.arange(n_rows // 15) % 8]
        centres = topics + rng.normal(0, 0.6, topics.shape)
        points = centres[np.arange(n_rows) % len(centres)] + rng.normal(
            0, 0.08, (n_rows, 24)
        )
        vectors = make_vectors_df(spark, *enumerate(points.tolist()))
        index = build_index(vectors, sample_rows=512, partition_rows=200)
        queries = vectors.filter("vec_id % 53 = 0")

        actual = rows_of(index.search(queries, 5, probes=3), *RESULT_COLUMNS)

        assert (
            recall(actual, brute_force_neighbours(points, range(0, n_rows, 53))) >= 0.9
        )
        probed = [
            partition
            for (partition,) in rows_of(index.visits(queries, 5, probes=3), "partition")
        ]
        candidates_per_query.append(
            index.sizes[probed].sum() / len(range(0, n_rows, 53))
        )
    assert candidates_per_query[1] < 1.3 * candidates_per_query[0]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
    vectors = make_vectors_df(
        spark, *rows_2d, (2, [3.0, 4.0]), (3, [1.0, 0, 0]), (4, [3.0, 0, 4.0])
    )
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id IN (0, 3)"), 5)
    assert_same_rows(
        rows_of(result, *RESULT_COLUMNS),
        [(0, 1, 2, 0.6), (0, 2, 1, 0.0), (3, 1, 4, 0.6)],
    )


def test_skewed_partition_is_searched_in_blocks_with_ties_broken_by_lowest_id(spark):
    points = generate_clustered_vectors(6000)
    points[1000:] = points[1000]
    vectors = make_vectors_df(spark, *enumerate(points.tolist()))
    index = build_index(vectors, sample_rows=256)

    result = index.search(
        vectors.filter("vec_id % 250 = 0"), 5, probes=len(index.sizes)
    )

    assert index.sizes.max() >= 5000
    assert_same_rows(
        rows_of(result, *RESULT_COLUMNS),
        list(brute_force_neighbours(points, range(0, 6000, 250))),
    )


def test_ignores_null_empty_zero_and_non_finite_vectors(spark):
    vectors = make_vectors_df(
        spark,
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        (2, [0.0, 2.0]),
        (2, [5.0, 0.0]),
        (3, None),
        (4, [0.0, -0.0]),
        (5, [1.0, None]),
        (6, [1.0, float("nan")]),
        (7, [float("-inf"), 1.0]),
        (8, []),
        (9, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    )
    assert_same_rows(
        rows_of(find_nearest_neighbours(vectors, vectors, 5), *RESULT_COLUMNS),
        [
            (0, 1, 1, 0.6),
            (0, 2, 2, 0.0),
            (1, 1, 2, 0.8),
            (1, 2, 0, 0.6),
            (2, 1, 1, 0.8),
            (2, 2, 0, 0.0),
        ],
    )


def test_empty_table_returns_no_neighbours(spark):
    queries = make_vectors_df(spark, (0, [1.0]))
    assert find_nearest_neighbours(queries.limit(0), queries, 5).isEmpty()


def test_recall_and_scores_on_sample_embeddings(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    points = np.array([vector for _, vector in rows])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)

    actual = rows_of(embedding_neighbours(spark, sample_dir))

    ground_truth = list(brute_force_neighbours(points, range(0, len(points), 50)))
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert recall(actual, ground_truth) >= 0.9
    assert all(
        abs(unit_vectors[a] @ unit_vectors[b] - score) < 1e-12
        for a, _, b, score in actual
    )
