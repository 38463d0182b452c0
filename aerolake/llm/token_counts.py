"""Exact token counts of every prefix of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.bpe import ByteBpe
from aerolake.llm.textblocks import blocks


def prefix_token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key as `key`, `n_bytes` (UTF-8) and `prefix_tokens`.

    Element i of `prefix_tokens` is the number of tokens that the vocabulary file `tokenizer`
    gives for the first i characters alone, so truncation and budget questions need no further
    encoding. The last element counts the whole text. Null and empty texts have an empty array;
    other columns are not read. Each task holds a few megabytes of text at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer)
        for batch in blocks(batches, "text"):
            tables = [bpe.prefix_counts(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, tables)]).astype(np.int32)
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            lists = pa.ListArray.from_arrays(ends, np.concatenate(tables))
            yield pa.RecordBatch.from_arrays([batch.column("key"), sizes, lists], ["key", "n_bytes", "prefix_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, prefix_tokens array<int>")


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of the first `n_chars` characters; all of them if the text is shorter."""
    last = F.least(n_chars, F.size(prefix_tokens)).cast("int")
    return F.coalesce(F.get(prefix_tokens, last - 1), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that encodes to at most `budget` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1))
    return F.coalesce(F.array_max(fits), F.lit(0)).cast("long")
