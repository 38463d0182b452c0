"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, folder) and works on all rows that the one before it kept. All but
the last return the columns of the documents. `run` writes every stage's result to the shared
checkpoint folder and goes on from there, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm import mixing, near_duplicates, packing, queries, secret_scan, toxicity
from aerolake.settings import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def row_number() -> Column:
    """Number of a row among those of equal `row`."""
    return F.row_number().over(Window.partitionBy("row").orderBy("row"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression model, fitted on the labelled ones, doesn't take for toxic."""
    model = toxicity.training_model(docs, queries.table(spark, folder, "labels").where(~queries.held_out()))
    return toxicity.without_toxic(docs, model).select(COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with at least 80 % common five-word shingles, that of the smallest id.

    Rows are told apart by id and text, so ids may be null or repeat. Documents without words all stay.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    classes = near_duplicates.near_duplicate_classes(rows, key="row").join(rows.select("row", "doc_id").distinct(), "row")
    first = classes.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row"), F.max("n_shingles").alias("n_shingles"))
    return rows.join(first, "row").withColumn("number", row_number()).where("number = 1 or n_shingles = 0").select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and random-looking strings replaced by a mark."""
    found = secret_scan.secret_spans(docs, secret_scan.pair_weights(secret_scan.training_samples(docs)))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def at_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; a last partial copy is cut after its last word.

    Rows are told apart by all their columns, so ids may be null or repeat; equal rows take their shares in turn.
    """
    rows = docs.select(*COLUMNS, F.struct("doc_id", "lang", "source", "n_chars", F.xxhash64("text").alias("content")).alias("row"))
    shares = mixing.mixed(rows, queries.SOURCE_WEIGHTS, key="row").groupBy("row").agg(
        F.first("size").alias("size"), F.collect_list("taken").alias("shares"))
    taken = rows.join(shares, "row").withColumn("number", row_number()).withColumn("taken", F.expr("shares[number - 1]")).where(
        "taken > 0").withColumn("copy", F.explode(F.expr("sequence(1L, ceil(taken / size))")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), mixing.first_words(F.col("text"), left)).otherwise(F.col("text"))
    return taken.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of several lengths."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file())).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("secrets", without_secrets),
    ("source mix", at_target_weights),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, path = queries.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
