"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected onto a few random directions, and a Hilbert curve through that space puts
them in an order in which neighbours mostly stay near each other.  What one curve tears apart
another, turned and shifted, keeps together.  Spark sorts the vectors along each curve by ranges
and cuts the order into blocks; a query is compared with its own block and those around it, on
every curve, by its exact distance, and the nearest of all are merged.

How many blocks around it a query needs depends on the data: few where vectors form tight groups,
many where they spread evenly over many dimensions.  It is measured: a sample of the queries is
compared with all vectors, and the reach is set so that the curves find the wanted share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.ranges import numbered
from lumen.llm.tables import saved
from lumen.session import work_dir

DIRECTIONS, BITS = 7, 7  #: of the projected space, and bits of each coordinate; together they fit a long
BLOCK = 4096  #: vectors in a block, which a task holds at once
FIT_ROWS, PROBES = 5000, 200  #: vectors that set the scale of the curves, and queries that set the reach
KEYS = ["key_1", "key_2"]


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of the cells, one row each with a coordinate below ``2 ** bits`` for each axis."""
    axes = list(cells.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):  # turn and mirror each sub-cube so that the curve enters it where it left the last
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & lower)
            axes[0] = np.where(upper, axes[0] ^ lower, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ flip) >> bit & 1
    return place


class Curves:
    """Several Hilbert curves, each with random directions and its own shift, scaled to a sample."""

    def __init__(self, sample: np.ndarray, number: int):
        rng = np.random.default_rng(11)
        self.axes = [np.linalg.qr(rng.normal(size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))))[0] for _ in range(number)]
        self.low, self.width = [], []
        for axes in self.axes:
            low, high = np.percentile(sample @ axes, [1, 99], axis=0)
            width = max((high - low).max(), 1e-300) * 1.5
            self.low.append((low + high) / 2 - width * (0.5 + rng.uniform(-1, 1, len(low)) / 6))
            self.width.append(width)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """A row for each vector with its place on each curve; vectors outside the sample's range go to the border."""
        cells = [np.clip((vectors @ a - low) / width * (1 << BITS), 0, (1 << BITS) - 1) for a, low, width in zip(self.axes, self.low, self.width)]
        return np.stack([hilbert(c, BITS) for c in cells], axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 1)


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and distances of vectors as near as that of its ``most``-th nearest id."""
    squares = (vectors**2).sum(axis=1)
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0)[: len(ids)])
    for low in range(0, len(queries), 256):
        part = queries[low : low + 256]
        own = (part**2).sum(axis=1)
        about = own[:, None] + squares - 2 * part @ vectors.T
        of_ids = np.minimum.reduceat(about[:, order], first, axis=1) if len(first) < len(ids) else about
        last = np.partition(of_ids, most - 1, axis=1)[:, most - 1] if most < len(first) else np.full(len(part), np.inf)
        error = 1e-12 * (own + squares.max(initial=0))  # of the sums above; the distances given are of the differences
        for q, near in zip(part, about <= (last + error)[:, None]):
            at = np.flatnonzero(near)
            yield at, np.sqrt(((vectors[at] - q) ** 2).sum(axis=1))


def _usable(vector: Column) -> Column:
    """True for vectors without null and non-finite components that aren't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _first(rows: DataFrame, by: str | list[str], order: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each group, with their ``rank``; tasks leave out others before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= most)


def _probe(rows: DataFrame, probes: list, neighbours: int) -> DataFrame:
    """The exact nearest vectors (``key_1``, ``key_2``) of each probe, by comparison with all rows."""
    queries, ids = np.array([p["vector"] for p in probes], float), np.array([p["id"] for p in probes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in ids]
        for batch in batches:
            own = [c.to_numpy() for c in batch.columns[:3]]
            for low in range(0, len(batch), BLOCK):
                part = [c[low : low + BLOCK] for c in own]
                for i, (at, far) in enumerate(_nearest(queries, _matrix(batch.column(3).slice(low, BLOCK)), part[0], neighbours + 1)):
                    new = [(d, part[0][j], part[1][j], part[2][j]) for j, d in zip(at, far) if part[0][j] != ids[i]]
                    best[i] = sorted(best[i] + new)[:neighbours]
        found = [(i, *row) for i, rows in enumerate(best) for row in rows]
        kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["probe", "far", "id", *KEYS])

    found = rows.select("id", *KEYS, "vector").mapInArrow(run, "probe long, far double, id long, key_1 long, key_2 long")
    return _first(found, "probe", ["far", "id"], neighbours)


def _reach(rows: DataFrame, blocks: DataFrame, asked: DataFrame, neighbours: int, recall: float) -> int:
    """Blocks to each side that a query must look at for its neighbours to be found with the wanted share."""
    probes = asked.orderBy(F.xxhash64("id"), *KEYS).limit(PROBES).collect()
    if not probes:
        return 0
    spark = rows.sparkSession
    near = _probe(rows, probes, neighbours).select("probe", *KEYS).distinct()  # at most PROBES * neighbours rows
    own = spark.createDataFrame([(i, p["key_1"], p["key_2"]) for i, p in enumerate(probes)], "probe long, key_1 long, key_2 long")
    sides = [blocks.join(F.broadcast(side), KEYS).select("probe", *(KEYS if side is near else []), "curve", F.col("block").alias(name)) for side, name in ((near, "there"), (own, "here"))]
    apart = sides[0].join(F.broadcast(sides[1]), ["probe", "curve"]).groupBy("probe", *KEYS).agg(F.min(F.abs(F.col("there") - F.col("here"))).alias("apart"))
    found = np.sort([r["apart"] for r in apart.select("apart").collect()])
    return int(found[int(np.ceil(recall * len(found))) - 1]) if len(found) else 0


def _searched(dealt: DataFrame, most: int) -> DataFrame:
    """For each query in a block its nearest vectors there; ``dealt`` has a block's vectors before its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []
        for batch in batches:
            places = np.stack([batch.column(i).to_numpy() for i in range(3)])  # curve, block, whether a query
            cuts = np.flatnonzero((np.diff(places) != 0).any(axis=0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(low, high - low)
                matrix, here = _matrix(part.column(6)), tuple(places[:2, low])
                if here != block:
                    block, ids, vectors = here, [], []
                if not places[2, low]:
                    ids += part.column(5).to_pylist()
                    vectors.append(matrix)
                    continue
                if len(vectors) != 1:
                    vectors = [np.concatenate(vectors)] if vectors else [matrix[:0]]
                found = []
                keys = [part.column(i).to_numpy() for i in (3, 4)]
                for i, (at, far) in enumerate(_nearest(matrix, vectors[0], np.array([x[0] for x in ids], np.int64), most)):
                    near: dict[int, float] = {}
                    for d, x in sorted((d, x) for j, d in zip(at.tolist(), far.tolist()) for x in ids[j]):
                        near.setdefault(x, d)
                    found += [(keys[0][i], keys[1][i], x, d) for x, d in list(near.items())[:most]]
                if found:
                    columns = [pa.array(c, k) for c, k in zip(zip(*found), [pa.int64()] * 3 + [pa.float64()])]
                    yield pa.RecordBatch.from_arrays(columns, [*KEYS, "vec_id", "score"])

    return dealt.mapInArrow(run, "key_1 long, key_2 long, vec_id long, score double")


def nearest(df: DataFrame, queries: Column, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            curves: int = 4, recall: float = 0.95) -> DataFrame:
    """The nearest rows of ``df`` to each row that the condition ``queries`` picks, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id.  About ``recall`` of the true neighbours are
    found, and all of them in tables of up to ``BLOCK`` different vectors.  Null ids take no part,
    nor do vectors that are null, zero, of another length than most, or hold null or non-finite
    components.  Equal vectors are compared once, so any number of them may stand together.  An id
    with several vectors is as near as the nearest of them.
    """
    folder, most = work_dir(df.sparkSession, "nearest"), neighbours + 1
    vector = F.col(vector_column)
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asked"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (lengths["n"] if lengths else 0))
    rows = rows.withColumns({"key_1": F.xxhash64("vector"), "key_2": F.xxhash64(F.lit(1), "vector")})
    sample = rows.select("vector").orderBy("key_1", "key_2").limit(FIT_ROWS).collect()
    fitted = Curves(np.array([r["vector"] for r in sample], float) if sample else np.zeros((1, 1)), curves)

    @F.arrow_udf("array<long>")
    def places(vectors: pa.Array) -> pa.Array:
        return pa.array(list(fitted.places(_matrix(vectors))), pa.list_(pa.int64()))

    points = saved(rows.select("id", "asked", *KEYS, places("vector").alias("places")), f"{folder}/points")
    # of equal vectors the smallest ids are enough
    ids = _first(points.select("id", *KEYS).distinct(), KEYS, ["id"], most).groupBy(KEYS).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    single = points.groupBy(KEYS).agg(F.max("asked").alias("asked"), F.first("places").alias("places")).join(ids, KEYS)
    single = saved(single, f"{folder}/single")
    number = max(single.count(), 1)
    along = single.select(*KEYS, "asked", "ids", F.posexplode("places").alias("curve", "place"))
    ordered = numbered(along, ["curve", "place", *KEYS], f"{folder}/ordered")
    blocks = ordered.withColumn("block", F.expr(f"position % {number} div {BLOCK}")).select("curve", "block", *KEYS, "asked", "ids")
    last = (number - 1) // BLOCK
    reach = _reach(rows, blocks, rows.where("asked"), neighbours, recall) if last else 0

    window = F.sequence(F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(last)))
    to = F.concat(F.array(F.struct("block", F.lit(0).alias("query"))), F.when(F.col("asked"), F.transform(window, lambda b: F.struct(b.alias("block"), F.lit(1).alias("query")))).otherwise(F.array()))
    dealt = blocks.join(rows.select(*KEYS, "vector").dropDuplicates(KEYS), KEYS).select("curve", *KEYS, "ids", "vector", F.explode(to).alias("to"))
    dealt = dealt.select("curve", "to.block", "to.query", *KEYS, "ids", "vector").repartition("curve", "block").sortWithinPartitions("curve", "block", "query")
    near = _first(_searched(dealt, most).groupBy(*KEYS, "vec_id").agg(F.min("score").alias("score")), KEYS, ["score", "vec_id"], most).drop("rank")
    asked = points.where("asked").select(F.col("id").alias("query_id"), *KEYS).distinct()
    pairs = asked.join(near, KEYS).where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return _first(pairs, "query_id", ["score", "vec_id"], neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
