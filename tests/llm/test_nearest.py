"""Nearest neighbours against the distances to all vectors."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, place int"


def all_distances(rows, neighbours):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and v is not None and len(v) == 6 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    want = {}
    for q, x in usable:
        if q % 10 == 0:
            near = want.setdefault(q, {})
            for i, y in usable:
                if i != q:
                    near[i] = min(near.get(i, np.inf), float(np.sqrt(((x - y) ** 2).sum())))
    return {q: sorted((d, i) for i, d in near.items())[:neighbours] for q, near in want.items()}


def found(table, neighbours):
    out = {}
    for r in nearest.nearest(table, F.col("vec_id") % 10 == 0, neighbours).orderBy("query_id", "rank").collect():
        own = out.setdefault(r["query_id"], [])
        own.append((r["score"], r["vec_id"]))
        assert r["rank"] == len(own)
    return out


def rows_with_odd_ones(n):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6))], 1) for i in range(n)]
    same = [0.5, 0.0, 0.0, 0.0, 0.0, 0.25]
    rows += [(i, same, 1) for i in range(n, n + 60)] + rows[:5]  # many equal vectors, and repeated rows
    odd = [None, [], [0.0] * 6, [1.0] * 5, [1.0] * 5 + [None], [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5]
    return rows + [(i * 10, v, 1) for i, v in enumerate(odd, n)] + [(None, same, 1), (10, same, 1)]


def test_small_tables_are_searched_exactly(spark):
    rows = rows_with_odd_ones(200)
    got, want = found(spark.createDataFrame(rows, SCHEMA).repartition(3), 7), all_distances(rows, 7)
    assert got.keys() == want.keys()
    for q, near in want.items():
        assert [i for _, i in got[q]] == [i for _, i in near] and np.allclose([d for d, _ in got[q]], [d for d, _ in near], rtol=1e-12)


def test_blocks_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    rows = rows_with_odd_ones(2000)
    got, want = found(spark.createDataFrame(rows, SCHEMA).repartition(5), 5), all_distances(rows, 5)
    assert got.keys() == want.keys()
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in near}) / len(near) for q, near in want.items()]) >= 0.9


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (3, [2.0], 1)], SCHEMA)
    assert found(table, 10) == {0: [(1.0, 3)]}
    assert found(table.limit(0), 10) == {} and found(table.limit(1), 10) == {}


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_all_cells_step_by_step(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = nearest.hilbert(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
