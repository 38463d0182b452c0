"""Queries of the corpus operators: job(spark, folder) reads the folder's tables and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    alignment, chat, mixing, near_duplicates, near_vectors, nearest, packing, quality, repeats, secret_scan, token_counts, toxicity,
)

SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 512
NEIGHBOURS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, the byte-level one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checked).select(
        F.col("key").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_group")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at fixed weights takes."""
    return mixing.mixed(table(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "rate")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from the training text of every conversation."""
    shaped = chat.format_conversations(turns)
    read = shaped.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                         chat.trained_text(F.col("segments")).alias("trained"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit of one training window."""
    counted = token_counts.prefix_token_counts(table(spark, folder, "documents"), tokenizer_file())
    tokens = token_counts.tokens_of_prefix(F.col("prefix_tokens"), F.size("prefix_tokens"))
    return counted.select(F.col("key").alias("doc_id"), "n_bytes", tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common three-word shingles; the smallest id of a group is kept."""
    classes = near_duplicates.near_duplicate_classes(table(spark, folder, "documents"), size=3, percent=85)
    return classes.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the plain limits and its group's outlier test."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a document is kept for tests of fitted models: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; those held out never take part in fitting."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.training_model(docs, labels.where(~held_out()))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, access keys and random-looking strings in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = secret_scan.pair_weights(secret_scan.training_samples(docs))
    found = secret_scan.secret_spans(docs, weights).select("doc_id", "secret_spans")

    def written(spans):
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")

    base = F.filter("secret_spans", lambda m: m["kind"].isin(*secret_scan.BASE_KINDS))
    kinds = F.transform("secret_spans", lambda m: m["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows, by inner product of whole-number components, of every fiftieth embedding."""
    usable = table(spark, folder, "embeddings").where("embedding is not null").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    # Components beyond 2^53 / 256 stop there; floats hold no finer steps at that size.
    limit = float(1 << 53)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), 256 * x.cast("double")))))
    vectors = usable.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return nearest.nearest(vectors.where("id % 50 = 0"), vectors, k=NEIGHBOURS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats a passage of an earlier one, and a digest of what is left."""
    cleaned = repeats.without_repeats(table(spark, folder, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept_bytes", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document under a byte-level and a sentencepiece vocabulary overlap."""
    return alignment.tokenizer_alignment(table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95; the smallest id of a group is kept."""
    classes = near_vectors.near_vector_classes(table(spark, folder, "embeddings"))
    return classes.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
