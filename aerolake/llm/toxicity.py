"""Toxicity of texts by how well they compress under dictionaries of toxic and of ordinary text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.bpe import WordCache
from aerolake.llm.textblocks import blocks

# Bound on the labelled rows that the model is fitted on, for each class.
TRAINING_ROWS = 3000
THRESHOLD = 0.7
BETWEEN_WORDS = re.compile(rb"[^a-z\x80-\xff]+")
LONGEST_START = 12
SHARED_BYTES = 4000
GAINS = (2, 3, 4, 5)
ROUNDS = 6
ORDINARY_BYTES = 12_000
# Most frequent ordinary words that are tried against the toxic dictionary.
PLAIN_WORDS = 20_000


def word_starts(text: str) -> set[bytes]:
    """The beginnings (3 to 12 bytes) of a text's words, and the words."""
    words = set(BETWEEN_WORDS.split(text.encode().lower()))
    return {b" " + w[:n] for w in words for n in range(3, min(len(w), LONGEST_START) + 1)} | {b" " + w + b" " for w in words if w}


def one_of_copies(texts: list[str]) -> list[str]:
    """One text for each least hash of three-word shingles, so that copies don't make their rare words look telling."""
    found = {}
    for text in texts:
        words = text.encode().lower().split()
        found.setdefault(min((zlib.crc32(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))), default=0), text)
    return list(found.values())


def marked(own: Counter, n_own: int, other: Counter, n_other: int, least: float) -> list[bytes]:
    """Fragments that occur in clearly more of one class's texts than of the other's, the clearest first.

    The measure is the log ratio of both shares less 2.5 standard errors.
    """
    scored = []
    for fragment, a in own.items():
        b = other[fragment]
        ratio = np.log((a + 0.5) / (n_own + 1)) - np.log((b + 0.5) / (n_other + 1)) - 2.5 * np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if a >= 5 and ratio >= least:
            scored.append((-ratio, fragment))
    chosen: list[bytes] = []
    for _, fragment in sorted(scored):
        if not any(fragment in c for c in chosen):
            chosen.append(fragment)
    return chosen


@dataclass
class ToxicityModel:
    """Two dictionaries, and weights of how many of a text's words compress better under the toxic one."""

    toxic: bytes
    ordinary: bytes
    frame: tuple[bytes, bytes]
    weights: np.ndarray | None = None

    def compressors(self):
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.toxic, self.ordinary)]

    def gains(self) -> WordCache:
        """By word: bytes that the toxic dictionary saves over the ordinary one.

        A window is the word between two fixed passages that both dictionaries hold, so that the fixed
        cost of compression doesn't hide a short word.
        """
        toxic, ordinary = self.compressors()
        before, after = self.frame

        def gain(word: bytes) -> int:
            window = before + b" " + word + b" " + after
            return len(ordinary.compress(window)) - len(toxic.compress(window))

        return WordCache(gain)

    def features(self, text: str | None, gains: WordCache) -> np.ndarray:
        words = [w for w in BETWEEN_WORDS.split((text or "").encode().lower()) if w]
        found = np.fromiter(map(gains.__getitem__, words), np.int64, len(words))
        hits = np.array([np.count_nonzero(found >= g) for g in GAINS])
        return np.append(np.log(hits / (len(words) + 20) + 0.0005), [np.log(len(words) + 20), 1.0])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fitted(texts: list[str], toxic: list[bool], ordinary_weight: float = 1.0) -> ToxicityModel:
    """A model of labelled texts. If a class has none, the model takes no text for toxic.

    ordinary_weight: how many ordinary texts each given one stands for, against one for a toxic text.
    The threshold is set for that mixture, whatever the classes' shares among the given texts.
    """
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return ToxicityModel(b" " * 8, b" " * 8, (b"", b""), np.append(np.zeros(len(GAINS) + 1), -30.0))
    counts, sizes = {True: Counter(), False: Counter()}, {}
    for label in counts:
        distinct = one_of_copies([t for t, own in zip(texts, labels) if own == label])
        sizes[label] = len(distinct)
        for text in distinct:
            counts[label].update(word_starts(text))
    n_toxic, n_ordinary = sizes[True], sizes[False]
    fragments = b"".join(marked(counts[True], n_toxic, counts[False], n_ordinary, 1.0))
    shared: list[bytes] = []
    # Fragments that lean towards toxic texts must not enter the part that both dictionaries hold.
    even = {f: n + counts[True][f] for f, n in counts[False].items() if 2 * n * n_toxic > counts[True][f] * n_ordinary}
    for fragment, _ in sorted(even.items(), key=lambda x: (-x[1], x[0]))[:1200]:
        if not any(fragment in s for s in shared):
            shared.append(fragment)
    common = b"".join(shared)[:SHARED_BYTES]
    plain = [f for f, n in sorted(counts[False].items(), key=lambda x: (-x[1], x[0])) if n >= 3 and f in even and f.endswith(b" ")][:PLAIN_WORDS]
    mistaken = sorted(plain, key=zlib.crc32)[:200]
    for _ in range(ROUNDS):
        # Ordinary words that look toxic so far go into the ordinary dictionary.
        filler = b"".join(dict.fromkeys(mistaken))[-ORDINARY_BYTES:]
        model = ToxicityModel(fragments + common, filler + common, (common[100:124], common[700:724]))
        gains = model.gains()
        worst = sorted(plain, key=lambda f: (-gains[f.strip()] * np.log1p(counts[False][f]), f))
        mistaken += [f for f in worst[:150] if gains[f.strip()] > 1]
    gains = model.gains()
    x = np.array([model.features(t, gains) for t in texts])
    centre = np.append(x[:, :-1].mean(0), 0)
    model.weights = logistic(x - centre, labels)
    model.weights[-1] -= centre @ model.weights
    scores = model.score(x)
    cuts = np.unique(scores)
    rows = np.where(labels, 1.0, ordinary_weight)
    quality = [2 * (labels & (scores >= c)).sum() / (rows[scores >= c].sum() + labels.sum()) for c in cuts]
    best = int(np.argmax(quality))
    cut = np.clip((cuts[best] + cuts[max(best - 1, 0)]) / 2, 1e-9, 1 - 1e-9)
    model.weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - np.log(cut / (1 - cut))
    return model


def logistic(x: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, x.T @ (labels - p) - ridge * weights)
    return weights


def training_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits a model on at most `rows` labelled documents of each class, chosen by a hash of their key.

    The threshold follows the classes' shares among all labelled rows.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("boolean").alias("label")).where(
        "key is not null and label is not null")
    order = F.xxhash64("key")
    sample = chosen.where("label").orderBy(order).limit(rows).union(chosen.where("not label").orderBy(order).limit(rows))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(
        F.broadcast(sample), "key").orderBy("key", "text").select("text", "label").toArrow()
    total = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    stands_for = {label: max(1.0, total.get(label, 0) / rows) for label in (True, False)}
    return fitted(found["text"].to_pylist(), found["label"].to_pylist(), stands_for[False] / stands_for[True])


def scored(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `score` (0 to 1; 0.7 and more counts as toxic) of every row; other columns are not read.

    Null and empty texts get the score of a text without any word.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = model.gains()
        for batch in blocks(batches, "text"):
            features = np.array([model.features(t, gains) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.score(features))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, score double").withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of `docs`, with all columns, that score below the threshold."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = model.gains()
        for batch in blocks(batches, text):
            features = np.array([model.features(t, gains) for t in batch.column(text).to_pylist()])
            yield batch.filter(pa.array(model.score(features) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
