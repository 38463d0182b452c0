"""Alignment of two tokenizers: which tokens of one overlap which of the other, and how often over a corpus."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from aerolake.llm.bpe import ByteBpe, WordCache
from aerolake.llm.storage import kept
from aerolake.llm.textblocks import blocks
from aerolake.settings import new_run_dir

SPACE = "▁"
SPACED = re.compile(" *[^ ]+| +")
PAIR = 1 << 32
COMMON_PAIRS = 1_000_000
WORDS_HELD = 150_000
BLOCK_BYTES = 1 << 19
LINK_ROWS = 1000
SEPARATORS = (",", "|", ";", "")
ALIGNED = "row long, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


class BytePieces:
    """Token ids and token bytes of a byte-level vocabulary file; special strings in a text are plain text."""

    def __init__(self, path: str):
        self.bpe = ByteBpe(path)
        self.word_ids = WordCache(lambda word: array("I", self.bpe.word.encode_ordinary(word)).tobytes(), WORDS_HELD)
        self.bytes = [b""] * (1 + max([*self.bpe.tokens.values(), *self.bpe.special.values()]))
        for token, i in self.bpe.tokens.items():
            self.bytes[i] = token

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, self.bpe.words(text)))


class SpacedPieces:
    """Token ids and token bytes of a sentencepiece model with byte fallback that writes spaces as U+2581.

    Its pieces hold such marks only at their beginning, so a text is encoded word by word, each with the
    spaces before it, and answers are kept.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in pieces]
        self.space = self.model.piece_to_id(SPACE)
        self.word_ids = WordCache(self._word_ids, WORDS_HELD)

    def _word_ids(self, word: str) -> bytes:
        # The model itself adds the first space.
        return array("I", [self.space] if word == " " else self.model.encode(word[1:])).tobytes()

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.word_ids.__getitem__, SPACED.findall(text)))


def token_lists(vocabulary, texts: list[str]) -> pa.LargeListArray:
    encoded = [vocabulary.ids(t) for t in texts]
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), np.uint32).astype(np.int32))


def offsets(column: pa.Array) -> np.ndarray:
    """Where each value of a fresh large binary array begins, then its end."""
    return np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]


def restored(tokens: pa.LargeListArray, spelled: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Which texts are exactly the joined bytes of their tokens."""
    joined = spelled.take(tokens.flatten())
    bounds, data = offsets(joined)[tokens.offsets.to_numpy()], memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[a:b] == text for a, b, text in zip(bounds, bounds[1:], texts)], bool)


def end_table(tokens: pa.LargeListArray, spelled: pa.Array, name: str) -> pa.Table:
    """Every token's number in the batch beside the byte where it ends.

    Texts lie end to end, and both tokenizers spell the same bytes, so one number names both the document and the place.
    """
    lengths = pc.binary_length(spelled).cast(pa.int64()).take(tokens.flatten())
    return pa.table({"end": pc.cumulative_sum(lengths), name: pa.array(np.arange(len(lengths)))})


def overlaps(a: pa.LargeListArray, b: pa.LargeListArray, spelled_a: pa.Array, spelled_b: pa.Array) -> pa.Table:
    """`a` and `b`, the numbers of every two tokens whose bytes overlap, in order; `cut` where both end.

    Two tokens overlap just before the place where the first of them ends, so each end of either is one overlap:
    a full join on the ends, then each gap takes the next token of its side.
    """
    joined = end_table(a, spelled_a, "a").join(
        end_table(b, spelled_b, "b"), "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    cut = pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"]))
    return pa.table({"a": pc.fill_null_backward(joined["a"]), "b": pc.fill_null_backward(joined["b"]), "cut": cut})


def listed_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, doc_b: np.ndarray,
                  decimals: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All groups written in decimal numbers, and where each text's begin: `a,a|b;a|b,b`.

    last_a and last_b: the last token of each group on either side; doc_b: the last of each text.
    """
    size, after_a, after_b = len(decimals) // len(SEPARATORS), np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[last_a], after_b[last_b], after_b[doc_b] = 1, 2, 3
    # A token stands behind those of its own side and behind the other side's earlier groups.
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a + size * after_a
    at_b = np.arange(len(b)) + last_a[group_b] + 1
    codes[at_b] = b + size * after_b
    return decimals.take(pa.array(codes)), np.concatenate([[0], at_b[doc_b] + 1])


def aligned_texts(docs: DataFrame, bytes_file: str, spaces_file: str, key: str, text: str) -> DataFrame:
    """One row per document with its counts, the digest of its groups, and `links`: an id pair for every overlap, sorted and compressed."""
    kind = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = BytePieces(bytes_file), SpacedPieces(spaces_file)
        spelled = [pa.array(s.bytes, pa.large_binary()) for s in sides]
        size = max(map(len, spelled))
        decimals = pa.array([f"{i}{mark}".encode() for mark in SEPARATORS for i in range(size)], pa.large_binary())
        pack = ZstdCompressor(level=1).compress
        for batch in blocks(batches, "text", BLOCK_BYTES):
            texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
            coded = [t.encode() for t in texts]
            good = np.array([bool(t) for t in texts])
            lists = [token_lists(side, texts) for side in sides]
            for tokens, spelling in zip(lists, spelled):
                good &= restored(tokens, spelling, coded)
            at = np.flatnonzero(good)
            counts = np.zeros((4, len(texts)), np.int64)
            digests, links = [""] * len(texts), [b""] * len(texts)
            if len(at):
                a, b = (tokens.take(pa.array(at)) for tokens in lists)
                ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
                met = overlaps(a, b, *spelled)
                met_a, met_b, cut = met["a"].to_numpy(), met["b"].to_numpy(), met["cut"].to_numpy()
                owner = pc.list_parent_indices(a).to_numpy()[met_a]
                ends_a, ends_b = a.offsets.to_numpy()[1:], b.offsets.to_numpy()[1:]
                written, starts = listed_groups(ids_a, ids_b, met_a[cut], met_b[cut], ends_b - 1, decimals)
                places, data = offsets(written), memoryview(written.buffers()[2])
                for i, first, last in zip(at.tolist(), places[starts], places[starts[1:]]):
                    digests[i] = hashlib.sha256(data[first:last]).hexdigest()
                counts[0, at], counts[1, at] = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
                counts[2, at] = np.bincount(owner[cut], minlength=len(at))
                counts[3, at] = np.bincount(owner, minlength=len(at))
                codes = ids_a[met_a].astype(np.int64) * PAIR + ids_b[met_b]
                codes = codes[np.lexsort((codes, owner))]
                for i, part in zip(at.tolist(), np.split(codes, np.cumsum(counts[3, at])[:-1])):
                    links[i] = pack(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), *map(pa.array, counts), pa.array(digests), pa.array(links, pa.binary())],
                ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(align, ALIGNED.format(kind=kind))


def distinct_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Parts of the batches, each with `place` (of the document in the part), `pair` and `times` for every id pair that a document holds linked."""
    unpack = ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, batch.num_rows, LINK_ROWS):
            part = batch.slice(start, LINK_ROWS)
            links = [np.frombuffer(unpack(b) if b else b"", np.int64) for b in part.column("links").to_pylist()]
            place, pair = np.repeat(np.arange(len(links)), list(map(len, links))), np.concatenate(links)
            first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
            yield part, pa.table({"place": place[first], "pair": pair[first], "times": np.diff(first, append=len(pair))})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """`pair`, `n` (documents that hold it linked) and `best`: whether no other pair of its first id has a larger n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links in distinct_links(batches):
            counted = links.group_by("pair", use_threads=False).aggregate([("pair", "count")])
            yield from counted.select(["pair", "pair_count"]).rename_columns(["pair", "n"]).to_batches()

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = kept(counts.withColumn("first_id", F.shiftright("pair", 32)))
    most = counts.groupBy("first_id").agg(F.max("n").alias("most"))
    return counts.join(most, "first_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def tokenizer_alignment(docs: DataFrame, bytes_file: str, spaces_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how its tokens under two vocabularies align, and how usual these alignments are.

    bytes_file: a byte-level vocabulary (first side); spaces_file: a sentencepiece model (second side). Both
    encode the text after one more space. Two tokens are linked if their bytes overlap; places where tokens of
    both sides end cut a text into groups. Columns: the key, `n_a` and `n_b` (tokens), `n_groups`, `n_links`,
    `n_best` (links whose id pair is in as many documents as any pair of its first id), `count_sum` (documents
    that hold a link's id pair, over all links), and `groups_sha256`, of the groups as `a,a|b;a|b,b`.

    Texts that are null, empty or not exactly restored by both sides have no tokens: zeros and an empty digest.
    Repeated and null keys are separate rows; other columns aren't read.

    Counts of the most usual id pairs go to every task; how many these can be is bounded by COMMON_PAIRS, since
    each takes more than its share of all occurrences. The other pairs are in few documents each, so joining them
    by pair has no crowded key.
    """
    folder = new_run_dir(docs.sparkSession, "alignment")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}", compression="zstd")
        return frame.sparkSession.read.parquet(f"{folder}/{name}")

    aligned = stored(aligned_texts(docs, bytes_file, spaces_file, key, text), "links")
    counts = stored(pair_counts(aligned), "pairs")
    share = F.lit((counts.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS)
    usual = counts.where(F.col("n") > share).toArrow()
    kept_names = ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, links in distinct_links(batches):
            joined = links.join(usual, "pair", join_type="left outer", use_threads=False)
            known, times = joined["n"].is_valid(), joined["times"]
            place, size = joined["place"].to_numpy(), batch.num_rows
            # Sums below 2^53 are exact in double precision.
            total = np.bincount(place, pc.fill_null(pc.multiply(joined["n"], times), 0).to_numpy(), size)
            best = np.bincount(place, pc.multiply(pc.fill_null(joined["best"], False).cast(pa.int64()), times).to_numpy(), size)
            rare = joined.filter(pc.invert(known)).sort_by("place")
            ends = np.searchsorted(rare["place"].to_numpy(), np.arange(size + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([rare[n].combine_chunks() for n in ("pair", "times")], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept_names), pa.array(best.astype(np.int64)), pa.array(total.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pairs)], [*kept_names, "n_best", "count_sum", "rare"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    summed = stored(aligned.mapInArrow(add_up, f"{kinds}, n_best long, count_sum long, rare array<struct<pair:bigint,times:bigint>>"), "sums")
    others = summed.select("row", F.inline("rare")).join(counts.where(F.col("n") <= share), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count"))
    return summed.drop("rare").join(others, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")
