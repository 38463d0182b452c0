"""Near-duplicate documents: circulant MinHash finds candidates, exact Jaccard similarity confirms them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.storage import kept
from aerolake.llm.textblocks import blocks, mix, shingle_hashes, text_bytes, word_hashes

# 24 bands of 5 miss a pair of similarity 0.85 once in a million, one of 0.8 once in 14,000.
BANDS, ROWS = 24, 5
CELL_SHINGLES = 1_000_000


def second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)


def signatures(shingles: np.ndarray, bounds: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of every set that isn't empty, one row for each coordinate.

    A first permutation scatters the shingles; coordinate k is the minimum under a second one
    shifted circularly by k, so two permutations serve for all coordinates.
    """
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(second_permutation(scattered + np.uint32(k)), starts) for k in range(length)])


def named_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """`doc`, `text` and `body`, a hash of the text that tells apart the texts of one key."""
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("body"))


def sketches(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """`doc`, `body` (hash of the text), `n_shingles`, `content` and `content2` (hashes of the shingle set) and `bands` of every row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            shingles, bounds = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            content = np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((len(counts), BANDS), np.uint64)
            if len(full):
                content[:, full] = np.add.reduceat(np.stack([mix(shingles), mix(shingles + np.uint64(1))]), bounds[full], axis=1)
                found = signatures(shingles, bounds).astype(np.uint64)
                for band in range(BANDS):
                    value = np.full(len(full), band, np.uint64)
                    for row in found[band * ROWS:(band + 1) * ROWS]:
                        value = mix(value * np.uint64(31) + row)
                    bands[full, band] = value
            lists = pa.ListArray.from_arrays(
                np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("body"), pa.array(counts, pa.int64()), *(pa.array(c.view(np.int64)) for c in content), lists],
                ["doc", "body", "n_shingles", "content", "content2", "bands"])

    return named_texts(docs, key, text).mapInArrow(
        sketch, "doc long, body long, n_shingles long, content long, content2 long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """`shingles` (binary, distinct 64-bit hashes in rising order) in place of `text`; other columns stay."""
    others = [f for f in docs.schema if f.name != "text"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            shingles, bounds = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), size)
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(sets, pa.binary())],
                                             [*(f.name for f in others), "shingles"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(gather, f"{kinds}, shingles binary")


def links_within(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents whose sets are connected by pairs of at least `percent` similarity.

    A document is compared with all that are not reached yet at once, by marking its shingles.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(flat.max() + 1, bool)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    left, links = np.arange(len(docs)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        starts, rest = None, None
        while reached and len(left):
            this = reached.pop()
            if rest is None:
                rest = np.concatenate([parts[i] for i in left])
                starts = np.cumsum(np.append(0, sizes[left][:-1]))
            marks[parts[this]] = True
            shared = np.add.reduceat(marks[rest], starts, dtype=np.int64)
            marks[parts[this]] = False
            alike = 100 * shared >= percent * (sizes[this] + sizes[left] - shared)
            if alike.any():
                links += [(int(docs[this]), int(docs[i])) for i in left[alike]]
                reached += left[alike].tolist()
                left, rest = left[~alike], None
    return links


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One row per document row: `key` (long), `n_shingles` and `component_id`.

    Documents are linked if their sets of `size`-word shingles (A-Z lower-cased) have a Jaccard
    similarity of at least `percent` / 100; a component's id is its smallest key. Texts of fewer
    words count as one shingle; null and blank texts have none and no links. Repeated keys and null
    keys are allowed: each row gets the answer of its own text. Other columns are not read.

    Documents of equal sets are one from the start. Those that share a MinHash band fall into
    candidate groups, which hold every possible link. A group is compared in cells of bounded size
    whatever its share of the corpus, and only the links that connect it leave a cell.
    """
    sketched = kept(sketches(docs, size, key, text))
    full = sketched.where("n_shingles > 0 and doc is not null")
    same = ["n_shingles", "content", "content2"]
    classes = full.groupBy(*same).agg(F.min("doc").alias("first"))
    # A node of the graph is a shingle set, named by a hash; one document stands for it.
    node = F.xxhash64(*same).alias("node")
    leaders = kept(full.join(classes, same).where("doc = first").dropDuplicates(same).select(node, "doc", "body", "n_shingles", "bands"))

    buckets = leaders.select("node", F.explode("bands").alias("band"))
    lowest = buckets.groupBy("band").agg(F.min("node").alias("low"), F.count("node").alias("n")).where("n > 1")
    groups = kept(components(buckets.join(lowest, "band").select(F.col("node").alias("a"), F.col("low").alias("b"))))

    members = groups.join(leaders.select("node", "doc", "body", "n_shingles"), "node")
    cells = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("parts"))
    placed = members.join(cells, "component").select(
        "doc", "body", "node", "component", "parts", F.expr("pmod(xxhash64(node), parts)").alias("part"))
    texts = named_texts(docs, key, text).join(placed, ["doc", "body"]).drop("doc", "body")
    spread = shingle_sets(texts, size).withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).where(
        "parts = 1 or other <> part").withColumns(
        {"row": F.least("part", "other"), "col": F.greatest("part", "other")})

    def link(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        found = links_within(nodes, [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    links = spread.select("component", "row", "col", "node", "shingles").groupBy("component", "row", "col").applyInArrow(
        link, "a long, b long")
    joined, named = kept(components(links)), classes.select(*same, "first", node)
    smallest = named.join(joined, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    lead = named.join(joined.join(smallest, "component"), "node", "left").select(
        *same, F.coalesce("component_id", "first").alias("component_id"))
    return sketched.join(lead, same, "left").select(
        F.col("doc").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc")).otherwise(F.col("doc")).alias("component_id"))
