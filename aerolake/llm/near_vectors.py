"""Near-duplicate vectors: spherical-cap filters find candidates, exact cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.storage import kept

# Two vectors of cosine 0.95 share one of these filters in 99 of 100 cases, nearer ones more often.
CODES, FILTERS = 12, 2
EXPECTED_MEMBERS = 50
LEAST_WIDTH = 16
CELL_ROWS = 1024
BATCH_ROWS = 1000


class Code(NamedTuple):
    """A random product code: each filter direction joins one word of `first` with one of `second`."""
    rotation: np.ndarray
    first: np.ndarray
    second: np.ndarray


def cap_height(share: float, width: int) -> float:
    """Least inner product with a random direction that only `share` of all unit vectors reach."""
    height = np.linspace(1, -1, 400_001)
    area = np.cumsum(np.clip(1 - height ** 2, 0, None) ** ((width - 3) / 2))
    return float(height[np.searchsorted(area, share * area[-1])])


def product_codes(width: int, n_vectors: int) -> tuple[list[Code], float]:
    """The codes for so many vectors, and the inner product that counts as exceeding a filter direction.

    The number of directions grows with that of the vectors: a random vector exceeds about FILTERS
    directions of each code, and a direction is exceeded by about EXPECTED_MEMBERS unrelated vectors.
    """
    random, half = np.random.default_rng(64), width // 2
    share = min(0.1, EXPECTED_MEMBERS / max(n_vectors, 1))
    size = int(np.ceil(np.sqrt(FILTERS / share)))

    def words(length: int) -> np.ndarray:
        rows = random.normal(size=(size, length))
        return rows / np.linalg.norm(rows, axis=1)[:, None] / np.sqrt(2)

    codes = [Code(np.linalg.qr(random.normal(size=(width, width)))[0], words(half), words(width - half)) for _ in range(CODES)]
    return codes, cap_height(FILTERS / size ** 2, width)


def exceeded(units: np.ndarray, codes: list[Code], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number wherever a unit vector exceeds a filter direction, in order.

    List decoding: a word of the first half goes on only if the best word of the second could lift it to `least`.
    """
    rows, filters = [], []
    for number, code in enumerate(codes):
        turned, size = units @ code.rotation, len(code.first)
        one, two = turned[:, :code.first.shape[1]] @ code.first.T, turned[:, code.first.shape[1]:] @ code.second.T
        row, left = np.nonzero(one >= least - two.max(1)[:, None])
        part, right = np.nonzero(one[row, left][:, None] + two[row] >= least)
        rows.append(row[part])
        filters.append((np.int64(number) << 50) + left[part] * np.int64(size) + right)
    rows, filters = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((filters, rows))
    return rows[order], filters[order]


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as unit rows in double precision; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def with_filters(vectors: DataFrame, width: int, n_vectors: int) -> DataFrame:
    """Adds `filters`, the numbers of all filters that the vector exceeds, in order."""
    codes, least = product_codes(width, n_vectors)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows, filters = exceeded(unit_rows(part.column("vector"), width), codes, least)
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, filters)], [*part.schema.names, "filters"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("node", "n", "vector").mapInArrow(decode, f"node long, n long, vector {kind}, filters array<long>")


def met_before(filters: pa.Array, own: int) -> np.ndarray:
    """Which pairs of rows share a filter of a smaller number than `own`, where they are compared too."""
    flat, row = filters.flatten().to_numpy(), np.repeat(np.arange(len(filters)), np.diff(filters.offsets.to_numpy()))
    earlier = flat < own
    values, at, times = np.unique(flat[earlier], return_inverse=True, return_counts=True)
    shared = times[at] > 1
    marks = np.zeros((len(filters), len(values)), np.float32)
    marks[row[earlier][shared], at[shared]] = 1
    marks = marks[:, times > 1]
    return marks @ marks.T > 0


def groups_within(linked: np.ndarray) -> np.ndarray:
    """For every row the first row that it is connected with by links."""
    first = np.arange(len(linked))
    while True:
        near = np.where(linked, first, len(first)).min(1)
        lower = np.minimum(first, near)
        lower = np.minimum(lower, lower[lower])
        if (lower == first).all():
            return first
        first = lower


def links_of_cell(least: float, width: int):
    """For the members of one filter or a part of it: how many rows each is linked with that it doesn't meet in an earlier
    filter, and one link that connects it with its group."""
    def link(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        column = {name: cell[name].chunk(0) for name in cell.column_names}
        units, part = unit_rows(column["vector"], width), column["part"].to_numpy()
        linked = units @ units.T >= least
        np.fill_diagonal(linked, False)
        if cell["row"][0] != cell["col"][0]:
            linked &= part[:, None] != part
        near = np.flatnonzero(linked.any(1))
        if not len(near):
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "other")})
        linked, nodes = linked[np.ix_(near, near)], column["node"].to_numpy()[near]
        counted = linked & ~met_before(column["filters"].take(pa.array(near)), cell["filter"][0].as_py())
        links = counted @ column["n"].to_numpy()[near]
        return pa.table({"node": nodes, "links": links.astype(np.int64), "other": nodes[groups_within(linked)]})
    return link


def near_vector_classes(vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its key, `n_links` and `component_id`.

    Vectors are linked if their cosine in double precision is at least `least`; `n_links` counts the
    linked rows, `component_id` is the smallest key reachable by links. Vectors that are null, zero, empty
    or hold null or non-finite components, and rows of null key, link with nothing. Shorter vectors end in
    zeros. Repeated keys are separate rows; other columns aren't read. No rows give no rows.

    Equal vectors are one from the start. Every vector is decoded to the filter directions it exceeds, and
    those of one filter are compared, a crowded filter in cells of bounded size. A cell returns counts and
    the links that connect it, never all pairs. A pair that shares no filter is missed: see CODES.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = F.col("key").isNotNull() & F.coalesce(
        F.exists("vector", lambda x: x != 0)
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    same = kept(rows.where(usable).groupBy("vector").agg(F.min("key").alias("low"), F.count("key").alias("n"))
                .withColumn("node", F.monotonically_increasing_id()))
    total, width = same.agg(F.count("node"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    width = max(width, LEAST_WIDTH)
    filtered = kept(with_filters(same, width, total))
    members = filtered.select("node", "n", "vector", "filters", F.explode("filters").alias("filter"))
    sizes = members.groupBy("filter").agg(F.count("node").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / CELL_ROWS)
    placed = members.join(sizes, "filter").withColumn("parts", parts).withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    cells = placed.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).withColumns(
        {"row": F.least("part", "other"), "col": F.greatest("part", "other")})
    found = kept(cells.select("filter", "row", "col", "part", "node", "n", "vector", "filters").groupBy("filter", "row", "col")
                 .applyInArrow(links_of_cell(least, width), "node long, links long, other long"))
    joined = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = same.select("vector", "node", "low", "n").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    answers = grouped.join(lowest, "component").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").select(
        "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = rows.where(usable).join(answers, "vector").select("key", "n_links", "component_id")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).withColumnRenamed("key", key)
