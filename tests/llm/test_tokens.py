"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm import packing, token_counts
from aerolake.llm.bpe import ByteBpe

PARTS = ["the", " ", "  ", "\n", "'re", "'s", "'ll", "'v", "é", "ñ", "½", "日本", "<|endoftext|>", "<|endo", "a", "ing",
         "1", "23", "!!", "_", "\t", " ", "\u0085", "\x1c", "don't", "THE", "....", "=", "😀", "\r\n", "ab" * 40, "é" * 70]


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def texts(n: int) -> list[str]:
    chosen = random.Random(3)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(0, 9))) for _ in range(n)]


def test_every_prefix_has_the_count_of_the_library(path, encode):
    bpe = ByteBpe(path)
    for text in texts(400):
        assert bpe.prefix_counts(text).tolist() == [len(encode(text[:i])) for i in range(1, len(text) + 1)]
        assert np.frombuffer(bpe.ids(text), np.uint32).tolist() == encode(text)


def test_counts_budgets_and_odd_rows(spark, path, encode):
    rows = [(1, "The cat's here", "x"), (1, "The cat's here", "x"), (None, "  two", "y"), (3, None, None), (4, "", "z"), (5, "word " * 9000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
    counted = token_counts.prefix_token_counts(docs, path)
    got = counted.select("key", "n_bytes", token_counts.tokens_of_prefix(F.col("prefix_tokens"), F.lit(6)).alias("six"),
                         token_counts.longest_prefix(F.col("prefix_tokens"), 3).alias("fits"),
                         F.size("prefix_tokens").alias("n")).collect()
    expected = []
    for key, text, _ in rows:
        text = text or ""
        fits = max((i for i in range(min(len(text), 99) + 1) if len(encode(text[:i])) <= 3), default=0)
        expected.append((key, len(text.encode()), len(encode(text[:6])), fits, len(text)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert token_counts.prefix_token_counts(docs.limit(0), path).count() == 0


def test_packed_pieces_restore_every_document(spark, path, encode):
    chosen = random.Random(5)
    rows = [(i, " ".join(chosen.choices(["alpha", "be", "gamma ray", "ü"], k=chosen.choice([0, 3, chosen.randint(9, 900), 3000]))), i)
            for i in range(150)] + [(7, "twice", 0), (900, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id long")
    packed = packing.pack(packing.token_pieces(docs, path)).toPandas()
    for key, text, _ in rows:
        if key == 7:
            continue
        own = packed[packed.key == key].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), np.uint32).tolist() == [*encode(text or ""), packing.END_ID]
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
    padded = 0
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == np.cumsum([0, *sequence.length])[:-1].tolist()
        window = sequence.window.iloc[0]
        assert sequence.length.sum() <= window <= 1024 and sequence.step_group.nunique() == 1
        padded += window - sequence.length.sum()
    assert padded < 0.05 * packed.length.sum()
    steps = packed.drop_duplicates("sequence_id").groupby("step_group").window
    assert (steps.nunique() == 1).all() and (steps.sum() <= packing.STEP_TOKENS).all()
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0
