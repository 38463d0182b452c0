"""Exact nearest neighbours by inner product: a Voronoi join over cells around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import kept

LEAST_PIVOTS = 16
BLOCK_ROWS = 1024
LARGEST = 1 << 53
BLOCK = "cell int, low double, high double, ids binary, vectors binary, kind string, size int, others int"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Data vectors with one more component that gives all the same norm: then the largest inner product is the least distance."""
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors.astype(float) ** 2).sum(1), 0))
    return np.column_stack([vectors, rest])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits stop at the largest number."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < LARGEST:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    exact = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def in_blocks(rows: DataFrame, pivots: np.ndarray, width: int, radius: float | None) -> DataFrame:
    """Rows (id, vector) as blocks of up to BLOCK_ROWS vectors of one cell, at similar distance from its pivot.

    radius: of the data's ball; None for queries, whose additional component is 0. `others` is how many
    rows of a block, at least, have another id than any given one.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            points = np.column_stack([vectors, np.zeros(len(vectors))]) if radius is None else lifted(vectors, radius)
            away = distances(points, pivots)
            cells = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(away[np.arange(len(cells)), cells])],
                ["id", "vector", "cell", "away"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = batch.column("cell").to_numpy(), batch.column("away").to_numpy()
            vectors, ids = matrix(batch.column("vector"), width), batch.column("id").to_numpy()
            edges = np.unique([0, *(np.flatnonzero(np.diff(cells)) + 1), *range(0, len(cells), BLOCK_ROWS), len(cells)])
            out = []
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                part = vectors[a:b]
                kind = next(k for k in ("<i2", "<i4", "<i8") if np.abs(part).max(initial=0) <= np.iinfo(k).max)
                out.append((int(cells[a]), float(away[a:b].min()), float(away[a:b].max()), ids[a:b].tobytes(),
                            part.astype(kind).tobytes(), kind, b - a, b - a - int(np.unique(ids[a:b], return_counts=True)[1].max())))
            columns = list(zip(*out)) if out else [()] * 8
            kinds = (pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["cell", "low", "high", "ids", "vectors", "kind", "size", "others"])

    placed = rows.mapInArrow(place, "id long, vector array<long>, cell int, away double")
    return placed.repartitionByRange("cell", "away", "id").sortWithinPartitions("cell", "away", "id").mapInArrow(gather, BLOCK)


def nearest(queries: DataFrame, data: DataFrame, k: int, n_pivots: int | None = None) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: the k data rows of largest inner product for every query.

    Both inputs have `id` (long) and `vector` (array of long). Ties go to the smaller id. A data row
    with the query's own id is left out; repeated ids are separate rows. Null vectors take no part;
    shorter vectors end in zeros; other columns aren't read.

    Pivots are data rows picked by hash; unless given, their number grows with the square root of the
    rows, so that cells do too. Each cell's radius and its k nearest distances, a few
    numbers per pivot, bound how far the neighbours of a cell's queries can be. A block of data
    goes only to the cells whose bound it meets, and meets their queries block by block, so a
    crowded cell is many small tasks.
    """
    queries, data = (f.select("id", "vector").where("id is not null and vector is not null") for f in (queries, data))
    empty = data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    widths = data.select("vector").union(queries.select("vector")).agg(F.max(F.size("vector"))).first()[0]
    if not widths:
        return empty
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    radius, n_rows = data.agg(F.sqrt(F.max(norm)), F.count("*")).first()
    if radius is None:
        return empty
    n_pivots = n_pivots or max(LEAST_PIVOTS, int(n_rows ** 0.5) // 16)
    picked = data.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vector").toArrow()
    pivots = np.unique(lifted(matrix(picked["vector"], widths), radius), axis=0)
    blocks, asked = kept(in_blocks(data, pivots, widths, radius)), kept(in_blocks(queries, pivots, widths, None))

    # A block up to `high` away holds `others` neighbours of any query within that distance of its pivot.
    near = blocks.where("others > 0").withColumn("place", F.sum("others").over(
        Window.partitionBy("cell").orderBy("high", "low").rowsBetween(Window.unboundedPreceding, 0)) - F.col("others")).where(
        F.col("place") < k).select("cell", "high", "others").collect()
    reach = {r.cell: r.far for r in asked.groupBy("cell").agg(F.max("high").alias("far")).collect()}
    between, slack, routes = distances(pivots, pivots), 1e-6 * (1 + radius), []
    for cell, far in reach.items():
        bound, found = np.inf, 0
        for limit, others in sorted((far + between[cell, b.cell] + b.high, b.others) for b in near):
            found += others
            if found >= k:
                bound = limit
                break
        for other in range(len(pivots)):
            gap = float(between[cell, other])
            routes.append((cell, other, float(gap - far - bound - slack), float(gap + far + bound + slack)))
    if not routes:
        return empty
    routed = data.sparkSession.createDataFrame(routes, "asking int, cell int, least double, most double")
    asking = asked.select(F.col("cell").alias("asking"), *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "kind")])
    pairs = blocks.join(F.broadcast(routed), "cell").where("high >= least and low <= most").select(
        "asking", "ids", "vectors", "kind").join(asking, "asking")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, asked_ids = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["q_ids"], np.int64)
                vectors = np.frombuffer(own["vectors"], own["kind"]).reshape(len(ids), -1)
                scores = products(np.frombuffer(own["q_vectors"], own["q_kind"]).reshape(len(asked_ids), -1), vectors)
                by_id = np.argsort(ids, kind="stable")
                ids, scores = ids[by_id], scores[:, by_id]
                best = np.argsort(~scores, axis=1, kind="stable")[:, :k + np.bincount(np.searchsorted(ids, ids)).max()]
                keep = ids[best] != asked_ids[:, None]
                keep &= np.cumsum(keep, axis=1) <= k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_ids, keep.sum(1))), pa.array(ids[best][keep]),
                     pa.array(np.take_along_axis(scores, best, 1)[keep])], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
