"""Removal of passages that repeat across documents, by sorting the suffixes that can match."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import kept
from aerolake.llm.textblocks import BYTE_CODE, STEP, blocks, mix, text_bytes

PASSAGE = 50
GRAM = 20
SHALLOW_WORDS = 3
# An anchor with so many different stretches in so many documents is a common one.
SAMPLE_DOCS, COMMON_STRETCHES = 5000, 20
HELD_STRETCHES = 1 << 20
BUCKET_BYTES = 1 << 21
# A stretch's place in one number: text mark, start, length, whether a smaller document is known to hold it, whether it is a single passage.
MARK_BITS, MARK_AT, START_AT, LENGTH_AT = 25, 38, 7, 2


@lru_cache(maxsize=2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse."""
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(length, m))) for m in (STEP, inverse))


def stretches(data: np.ndarray, offsets: np.ndarray, common: np.ndarray | tuple = ()) -> tuple[np.ndarray, ...]:
    """Covers all passages of some texts by stretches around anchors: text number, start, length, anchor hash,
    content hash, and whether the anchor is a `common` one.

    A passage's anchor is its 20-byte string of least hash, so equal passages have equal anchors.
    Neighbouring passages with the same anchor form one stretch, but those of a common anchor stay single.
    """
    n = len(data)
    if n < PASSAGE:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    up, down = powers(1 << max(20, n.bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODE[data] * up[:n]))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, missing = 1, PASSAGE - GRAM + 1
    while width < missing:
        step = min(width, missing - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(anchor)) + PASSAGE <= offsets[owner[:len(anchor)] + 1])
    if not len(starts):
        return stretches(data[:0], offsets[:1])
    new = np.append(True, (np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1))
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    at = anchor[first]
    single = np.isin(mix(grams[at] + np.uint64(7)), common)
    count = np.where(single, last - first + 1, 1)
    row = np.repeat(np.arange(len(first)), count)
    length = np.where(single, PASSAGE, last + PASSAGE - first)[row]
    first = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = at[row]
    content = mix(mix((sums[first + length] - sums[first]) * down[first]) + ((at - first) * 1024 + length).astype(np.uint64))
    return owner[first], first - offsets[owner[first]], length, mix(grams[at] + np.uint64(7)), content, single[row]


class BlindTrie:
    """Classes of equal strings. A search reads only the bytes where known strings part, then compares once."""

    def __init__(self):
        self.root, self.strings = None, []

    def place(self, string: bytes) -> int:
        """The number of the string's class, a new one for a new string."""
        if self.root is None:
            self.root = 0
            self.strings.append(string)
            return 0
        node = self.root
        while type(node) is tuple:
            node = node[1].get(string[node[0]], node[2])
        known = self.strings[node]
        if known == string:
            return node
        common = len(string) - 1 - ((int.from_bytes(known) ^ int.from_bytes(string)).bit_length() - 1) // 8
        leaf, above, node = len(self.strings), None, self.root
        self.strings.append(string)
        while type(node) is tuple and node[0] < common:
            above, node = node, node[1][string[node[0]]]
        if type(node) is tuple and node[0] == common:
            node[1][string[common]] = leaf
        else:
            branch = (common, {known[common]: node, string[common]: leaf}, leaf)
            if above is None:
                self.root = branch
            else:
                above[1][string[above[0]]] = branch
        return leaf


def repeated_windows(data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether the 50-byte string at each start also occurs at a start of a smaller document.

    Deep-shallow sorting: the strings are split by 8 bytes at a time down to a shallow depth, groups
    of one drop out, and blind tries order the groups that still agree.
    """
    repeated = np.zeros(len(starts), bool)
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(SHALLOW_WORDS):
        at = starts[left] + 8 * depth
        word = np.zeros(len(left), np.uint64)
        for i in range(8):
            word = (word << np.uint64(8)) | data[at + i].astype(np.uint64)
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        new = np.append(True, (np.diff(group) != 0) | (word[1:] != word[:-1]))
        group = np.cumsum(new) - 1
        crowd = np.bincount(group)[group] > 1
        left, group = left[crowd], group[crowd]
        if not len(left):
            return repeated
    text = data.tobytes()
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for a, b in zip(edges, edges[1:]):
        members, trie = left[a:b], BlindTrie()
        classes = np.array([trie.place(text[s:s + PASSAGE]) for s in starts[members].tolist()])
        lowest = np.full(len(trie.strings), np.iinfo(np.int64).max)
        np.minimum.at(lowest, classes, docs[members])
        repeated[members] = docs[members] > lowest[classes]
    return repeated


def joined_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that spans cover; spans may overlap or touch."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def common_anchors(texts: DataFrame, n_docs: int) -> np.ndarray:
    """Hashes of the anchors that many different stretches share, found in a sample of the documents.

    The choice only decides how passages are spread over tasks, not which of them go.
    """
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "body"):
            _, _, _, names, content, _ = stretches(*text_bytes(batch.column("body")))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(content.view(np.int64))], ["anchor", "content"])

    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(-(-n_docs // SAMPLE_DOCS) or 1)) == 0)
    found = sample.select("body").mapInArrow(anchor, "anchor long, content long").distinct().groupBy("anchor").count()
    return np.array([r.anchor for r in found.where(F.col("count") >= COMMON_STRETCHES).collect()], np.int64).view(np.uint64)


def held_earlier(docs: np.ndarray, names: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether a smaller document has an equal stretch."""
    order = np.lexsort((content, names))
    new = np.append(True, (np.diff(names[order]) != 0) | (np.diff(content[order]) != 0))[:len(order)]
    earlier = np.zeros(len(order), bool)
    if len(order):
        earlier[order] = docs[order] > np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return earlier


def packed_stretches(rows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Stretches (document, place, anchor hash, content hash) as one binary value for each bucket.

    Those that may be equal share a bucket. If a smaller document among these rows has an equal one,
    the answer is known, and the stretch goes to any bucket without its hashes. Values hold the first
    bytes of all numbers, then the second ones and so on, which compresses well.
    """
    docs, place, names, content = rows
    known = held_earlier(docs.view(np.int64), names, content)
    spread = np.where(known, mix(docs + mix(place)), np.where(place & np.uint64(1), content, names))
    bucket = ((spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    short = np.stack([docs, place | (known.astype(np.uint64) << np.uint64(1)), np.where(known, 0, names & np.uint64(0xFFFFFFFF)),
                      np.where(known, 0, content & np.uint64(0xFFFFFFFFFF))])[:, order]
    edges = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order))
    values = [np.ascontiguousarray(short[:, a:b]).view(np.uint8).reshape(4, b - a, 8).transpose(0, 2, 1).tobytes()
              for a, b in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), pa.array(values, pa.binary())], ["bucket", "packed"])


def judged_stretches(table: pa.Table) -> pa.Table:
    """Of one bucket, the stretches that an earlier document holds (without anchor) and those still to be compared."""
    values = [np.frombuffer(v, np.uint8).reshape(4, 8, -1).transpose(0, 2, 1) for v in table["packed"].to_pylist()]
    docs, place, names, content = np.ascontiguousarray(np.concatenate(values, axis=1)).view(np.uint64)[..., 0]
    docs, whole = docs.view(np.int64), (place & np.uint64(2)) > 0
    left = np.flatnonzero(~whole)
    whole[left] = held_earlier(docs[left], names[left], content[left])
    left = np.flatnonzero(~whole & ((place & np.uint64(1)) == 0))
    left = left[np.argsort(names[left], kind="stable")]
    compared = np.zeros(len(docs), bool)
    if len(left):
        new = np.append(True, np.diff(names[left]) != 0)
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        compared[left] = (np.minimum.reduceat(content[left], first) != np.maximum.reduceat(content[left], first))[group]
    chosen = whole | compared
    anchor = (names | np.uint64(table["bucket"][0].as_py() << 32)).view(np.int64)
    return pa.table({"doc": docs[chosen], "place": place[chosen].view(np.int64), "anchor": pa.array(anchor[chosen], mask=whole[chosen])})


def shared_stretches(texts: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs more than once: doc, mark, start, length, and anchor, null if all of it goes.

    Two stretches are equal if both hashes are, at least 72 bits in all and more for larger inputs.
    """
    total = texts.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("bytes")).first()
    common, buckets = common_anchors(texts, total.docs), 1 + total.bytes // BUCKET_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in blocks(batches, "body"):
            owner, start, length, names, content, single = stretches(*text_bytes(batch.column("body")), common)
            docs, marks = (batch.column(c).to_numpy()[owner] for c in ("doc", "mark"))
            place = (marks << MARK_AT) | (start << START_AT) | ((length - PASSAGE) << LENGTH_AT) | single
            waiting.append(np.stack([docs.view(np.uint64), place.view(np.uint64), names, content]))
            if sum(w.shape[1] for w in waiting) >= HELD_STRETCHES:
                yield packed_stretches(np.concatenate(waiting, axis=1), buckets)
                waiting = []
        if any(w.shape[1] for w in waiting):
            yield packed_stretches(np.concatenate(waiting, axis=1), buckets)

    found = kept(texts.mapInArrow(deal, "bucket long, packed binary").groupBy("bucket").applyInArrow(
        judged_stretches, "doc long, place long, anchor long"))
    return found.select("doc", F.shiftright("place", MARK_AT).alias("mark"),
                        F.shiftright("place", START_AT).bitwiseAND((1 << MARK_AT - START_AT) - 1).alias("start"),
                        (F.shiftright("place", LENGTH_AT).bitwiseAND(31) + PASSAGE).alias("length"), "anchor")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `n_bytes`, `removed` (array of start and end in bytes) and `kept_bytes` for every row.

    A byte goes if a 50-byte string that covers it also starts in a document of smaller key.
    Strings are judged on the input. Null texts are empty; rows without key stay whole; rows of one
    key don't cut each other, and each is cut by its own text; other columns aren't read.

    Every passage lies in a stretch around its anchor. A stretch whose anchor occurs elsewhere either
    equals one of a smaller document, then all of it goes, or it is the first of its kind; only the
    first ones that share an anchor with different stretches have their suffixes sorted. The stretches
    of one anchor meet in one task. Next to a widely used passage an anchor has another stretch in
    every document, so the passages of such common anchors are spread one by one instead.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body")).withColumn(
        "mark", F.xxhash64("body").bitwiseAND((1 << MARK_BITS) - 1))
    named = texts.where("doc is not null")
    shared = shared_stretches(named)
    listed = shared.where("anchor is not null").groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("parts"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "body"):
            rows = [(doc, mark, p["start"], p["anchor"], body[p["start"]:p["start"] + p["length"]])
                    for doc, mark, value, parts in zip(*(batch.column(c).to_pylist() for c in ("doc", "mark", "body", "parts")))
                    for body in [(value or "").encode()] for p in parts]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (*[pa.int64()] * 4, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc", "mark", "start", "anchor", "bytes"])

    parts = named.join(listed, ["doc", "mark"]).mapInArrow(read, "doc long, mark long, start long, anchor long, bytes binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                anchors = batch.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[0]):
                    yield spans(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
                    waiting = []
                waiting.append(batch.slice(whole))
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    def spans(table: pa.Table) -> pa.RecordBatch:
        pieces = table["bytes"].to_pylist()
        sizes = np.array([len(p) for p in pieces], np.int64)
        count = np.maximum(sizes - PASSAGE + 1, 0)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = np.repeat(np.arange(len(pieces)), count)
        docs, start = table["doc"].to_numpy(), table["start"].to_numpy()
        hits = np.flatnonzero(repeated_windows(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[owner] + inner, docs[owner]))
        new = np.append(True, (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0))[:len(hits)]
        first, last = hits[new], hits[np.append(np.flatnonzero(new)[1:], len(hits)) - 1] if len(hits) else hits
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[owner[first]]), pa.array(table["mark"].to_numpy()[owner[first]]), pa.array(start[owner[first]] + inner[first]),
             pa.array(start[owner[first]] + inner[last] + PASSAGE)], ["doc", "mark", "start", "end"])

    partial = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc long, mark long, start long, end long")
    every = shared.where("anchor is null").select("doc", "mark", "start", (F.col("start") + F.col("length")).alias("end")).union(partial)
    removed = every.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "body"):
            sizes, runs, rest = [], [], []
            for value, own in zip(batch.column("body").to_pylist(), batch.column("spans").to_pylist()):
                body, found, at, left = (value or "").encode(), [], 0, []
                if own:
                    found = joined_spans(*(np.minimum([s[side] for s in own], len(body)) for side in ("start", "end")), len(body))
                for a, b in found:
                    left.append(body[at:a])
                    at = b
                sizes.append(len(body))
                runs.append([{"start": a, "end": b} for a, b in found])
                rest.append(b"".join([*left, body[at:]]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(runs, span), pa.array(rest, pa.binary())],
                                             ["key", "n_bytes", "removed", "kept_bytes"])

    nameless = texts.where("doc is null").withColumn("spans", F.lit(None).cast(removed.schema["spans"].dataType))
    return named.join(removed, ["doc", "mark"], "left").unionByName(nameless).mapInArrow(
        cut, "key long, n_bytes long, removed array<struct<start:long,end:long>>, kept_bytes binary").withColumnRenamed("key", key)
