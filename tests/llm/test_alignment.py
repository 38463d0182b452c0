"""Tokenizer alignment against a comparison of all tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolake.llm import alignment
from aerolake.llm.bpe import byte_symbols

PARTS = ["the ", "a", " ", "   ", "\n", "é", "日本", "<|endoftext|>", "<s>", "don't", "tokenization", "12", "😀", "\x00", "\t", ". ", "ing"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute_force(files, texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    symbols = {symbol: b for b, symbol in byte_symbols().items()}

    def spans(ids, spelled):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(spelled(i))))
            at = out[-1][2]
        return out, b"".join(map(spelled, ids))

    def piece(i):
        return bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    rows, links_of = [], []
    for text in texts:
        a, bytes_a = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(map(symbols.get, first.id_to_token(i))))
        b, bytes_b = spans(second.encode(text or ""), piece)
        if not text or not bytes_a == bytes_b == (" " + text).encode():
            rows.append((0, 0, 0, 0, ""))
            links_of.append([])
            continue
        links_of.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        rows.append((len(a), len(b), len(groups), len(links_of[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for links in links_of for pair in set(links))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(*row[:4], sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), row[4])
            for row, links in zip(rows, links_of)]


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 40])
def test_alignment_equals_comparison_of_all_tokens(spark, files, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)  # 40: most pairs are joined by pair
    chosen = random.Random(9)
    texts = ["".join(chosen.choices(PARTS, k=chosen.randint(1, 25))) for _ in range(200)]
    texts += [None, "", " ", "marks ▁ of spaces", "the the the " * 300, "the the the " * 300]
    docs = spark.createDataFrame([(i % 190, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = alignment.tokenizer_alignment(docs, *files)
    expected = [(i % 190, *row) for i, row in enumerate(brute_force(files, texts))]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.tokenizer_alignment(docs, *files).count() == 0
