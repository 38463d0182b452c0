"""Packing of tokenized documents into training sequences of several lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.bpe import ByteBpe
from aerolake.llm.textblocks import blocks

WINDOWS = (128, 256, 512, 1024)
END_ID = 0
STEP_TOKENS = 16_384


def cut(n_tokens: int, windows: tuple[int, ...] = WINDOWS) -> list[int]:
    """Lengths of the pieces of a document: whole longest windows, then the rest.

    A rest slightly longer than a shorter window fills that window alone and leaves a small
    piece that fills a gap elsewhere; any other rest stays in one piece.
    """
    longest = windows[-1]
    pieces, rest = [longest] * (n_tokens // longest), n_tokens % longest
    window = max((w for w in windows if w <= rest), default=0)
    if window and rest - window <= window // 8:
        pieces, rest = [*pieces, window], rest - window
    return [*pieces, rest] if rest else pieces


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Pieces of all documents: `key`, `start` (tokens before it), `length`, `ids` (binary, unsigned
    32-bit little-endian), `doc_tokens`. A document is its text's ids and one end id, so a null or
    empty text is the end id alone. Other columns are not read.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = ByteBpe(tokenizer), END_ID.to_bytes(4, "little")
        for batch in blocks(batches, "text"):
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                own, at = bpe.ids(value or "") + end, 0
                for length in cut(len(own) // 4, windows):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    ids.append(own[4 * at:4 * (at + length)])
                    totals.append(len(own) // 4)
                    at += length
            keys = batch.column("key").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(totals, pa.int64())], ["key", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(split, f"key {kind}, start long, length long, ids binary, doc_tokens long")


def fill_windows(lengths: np.ndarray, windows: tuple[int, ...] = WINDOWS) -> list[list[int]]:
    """Groups piece numbers into sequences, none over the longest window.

    Pieces are routed to the shortest window that holds them. A piece as long as its window is a
    sequence of its own. The others open longest windows, tier by tier from the longest, and each
    gap takes the longest piece that fits, mostly from shorter tiers.
    """
    longest, exact = windows[-1], set(windows)
    sequences, by_length, present = [], [[] for _ in range(longest + 1)], 0
    for piece, length in enumerate(lengths.tolist()):
        if length in exact:
            sequences.append([piece])
        else:
            by_length[length].append(piece)
            present |= 1 << length
    while present:
        gap, sequence = longest, []
        while fitting := present & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            sequence.append(by_length[length].pop())
            if not by_length[length]:
                present &= ~(1 << length)
            gap -= length
        sequences.append(sequence)
    return sequences


def pack(pieces: DataFrame, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Adds `sequence_id`, `offset`, `window` and `step_group` to every piece; all its columns stay.

    A sequence is padded up to its `window`. A step group holds sequences of one window, about
    `step_tokens` in all, dealt so that groups get a like share of short and long pieces.
    Pieces are spread by a hash of their key and start, so no document or source gathers in one
    task; each task packs one batch after another. Pieces of badly filled sequences get one more
    chance in the next batch. The order within a task is fixed, so a repeated task packs alike.
    """
    longest = windows[-1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, groups, waiting = TaskContext.get().partitionId() << 36, TaskContext.get().partitionId() << 36, None
        batches = iter(batches)
        batch = next(batches, None)
        while batch is not None or waiting is not None:
            following = next(batches, None) if batch is not None else None
            rows = pa.Table.from_batches([b for b in (waiting, batch) if b is not None]).combine_chunks()
            waited = waiting.num_rows if waiting is not None else 0
            lengths = rows["length"].to_numpy()
            order, later = [], []
            by_window: dict[int, list] = {}
            for sequence in fill_windows(lengths, windows):
                total = int(lengths[sequence].sum())
                if following is not None and total < 0.98 * longest and total not in windows and min(sequence) >= waited:
                    later += sequence
                else:
                    window = total if total in windows else longest
                    by_window.setdefault(window, []).append((int((lengths[sequence] ** 2).sum()), sequence))
            ids, offsets, sizes, steps = [], [], [], []
            for window, sequences in by_window.items():
                sequences.sort(reverse=True)
                n_groups = -(-len(sequences) * window // step_tokens)
                for i, (_, sequence) in enumerate(sequences):
                    lap, place = divmod(i, n_groups)
                    at = 0
                    for piece in sequence:
                        order.append(piece)
                        ids.append(number)
                        offsets.append(at)
                        sizes.append(window)
                        steps.append(groups + (place if lap % 2 == 0 else n_groups - 1 - place))
                        at += int(lengths[piece])
                    number += 1
                groups += n_groups
            out = rows.take(pa.array(order, pa.int64()))
            for name, values in (("sequence_id", ids), ("offset", offsets), ("window", sizes), ("step_group", steps)):
                out = out.append_column(name, pa.array(values, pa.int64()))
            yield from out.combine_chunks().to_batches()
            waiting = rows.take(pa.array(later, pa.int64())).combine_chunks().to_batches()[0] if later else None
            batch = following

    added = "sequence_id long, offset long, window long, step_group long"
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    spread = F.xxhash64("key", "start")
    return (pieces.repartition(spread).sortWithinPartitions(spread, "key", "start", "length")
            .mapInArrow(assign, f"{kinds}, {added}"))
