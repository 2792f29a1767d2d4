import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import create_df
from tests.support import NO_BROADCAST_CONF, collect_row_multiset, using_settings
from tillhouse.llm.cross_polytope import CrossPolytope, hadamard
from tillhouse.llm.neighbours import SearchPlan, nearest_neighbours


def create_embeddings_df(spark, rows):
    return create_df(spark, list(rows), "vec_id long, embedding array<double>")


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    np.testing.assert_allclose(hadamard(columns), matrix @ columns)


def test_probe_order_is_stable_and_visits_every_bucket_once():
    lsh = CrossPolytope.draw(dimensions=10, tables=2, buckets=150, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 10))
    all_probes = lsh.probe(vectors, lsh.buckets)
    assert (
        lsh.axes == (16, 3)
        and (np.sort(all_probes.reshape(5, -1)) == np.arange(2 * lsh.buckets)).all()
    )
    for num_probes in (1, 7):
        assert (lsh.probe(vectors, num_probes) == all_probes[:, :, :num_probes]).all()


def test_recall_with_varying_norms_skewed_bucket_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)) * rng.lognormal(sigma=0.4, size=(1500, 1))
    vectors[:500] = 2 * vectors[0] + rng.normal(size=(500, 12)) / 100
    vectors[500:560] = 9 * vectors[500]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    plan = SearchPlan(4, bucket_rows=16, tile_rows=200)
    with using_settings(spark, NO_BROADCAST_CONF):
        results = (
            nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 10, plan)
            .orderBy("query_id", "rank")
            .collect()
        )

    hits = 0
    for query_id in range(0, 1500, 10):
        neighbours, dot_products = [
            row for row in results if row.query_id == query_id
        ], (vectors * vectors[query_id]).sum(axis=1)
        exact_top_k = sorted(
            set(range(1500)) - {query_id},
            key=lambda vec_id: (-dot_products[vec_id], vec_id),
        )[:10]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [(-row.score, row.vec_id) for row in neighbours] == sorted(
            (-dot_products[row.vec_id], row.vec_id) for row in neighbours
        )
        hits += len(set(exact_top_k) & {row.vec_id for row in neighbours})
    assert hits >= 0.9 * 1500


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (4, [-3.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
    ]
    df = create_embeddings_df(
        spark,
        [*valid_rows, *invalid_rows, (9, [math.nan, 1.0]), (10, [-math.inf, 1.0])],
    )
    df = df.withColumns({"id": lit(1), "vector": lit(2), "score": lit(3)})
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id > 4"), plan=SearchPlan(tables=2)
    )
    assert collect_row_multiset(result_df) == {
        (0, 1, 2, 2.0): 1,
        (0, 2, 3, 2.0): 1,
        (0, 3, 4, -3.0): 1,
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_empty_result_with_schema(spark, rows):
    result_df = nearest_neighbours(
        create_embeddings_df(spark, rows),
        create_embeddings_df(spark, rows),
        plan=SearchPlan(tables=2),
    )
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
