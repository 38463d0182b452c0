"""Secrets in texts: fixed patterns, and character Markov models that tell random strings from identifiers.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in their listed order: pattern, and the least length of the whole match or, for assign, of its value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0-"
SAMPLE_ROWS = 2000
# Least mean log-likelihood ratio of a character pair.
THRESHOLD = 1.2
LEAST_PART = 20
BLOCK = 128
MATCH = "struct<start:int,rank:int,end:int,kind:string,value:int,own:string>"


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items, so that steps over a long one copy little."""
    return F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))).otherwise(F.array(F.slice(items, F.lit(1), F.lit(0))))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def over_earlier(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every number of an array, what `combine` makes of 0 and all earlier ones. Works block by block."""
    def running(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    def by_block(blocks: Column) -> Column:
        starts = running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)),
                                    lambda b, start: F.slice(running(b, start), F.lit(1), F.size(b))))

    return with_value(with_value(numbers, in_blocks), by_block)


def located(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches of a pattern, in code points: array of start, rank, end, kind, value length and own text.

    The text between the matches gives their places, summed up in one pass.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("own"), values.alias("value"))

    def place(step: Column, before: Column) -> Column:
        start = before + F.length(step["gap"])
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(step["own"])).alias("end"),
                        F.lit(kind).alias("kind"), F.length(step["value"]).alias("value"), step["own"].alias("own"))

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: F.length(s["gap"]) + F.coalesce(F.length(s["own"]), F.lit(0)))
        return F.zip_with(steps, over_earlier(lengths, lambda a, b: a + b), place)

    # What follows the last match is a gap without a match.
    matches = F.filter(with_value(steps, placed), lambda m: m["end"].isNotNull())
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast(f"array<{MATCH}>"))


def pair_symbols(value: Column) -> Column:
    """A string in the model's alphabet: letters without case, one digit, one sign."""
    return F.translate(F.lower(value), "123456789+/_=.", "000000000-----")


def training_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """`value` and `secret`: words of `rows` documents as identifiers, and hashes in several writings as random strings.

    Documents are picked by a hash of their key; those that share the last key picked all take part.
    """
    filled = docs.select(F.xxhash64(key).alias("place"), F.col(text).alias("text")).where("text is not null")
    # Only hashes are sorted; the texts stay where they are.
    last = filled.select("place").orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    chosen = filled.where(F.col("place") <= F.lit(last).cast("long"))
    words = chosen.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z_]{6,}"), F.lit(0))).alias("value"), F.lit(False).alias("secret"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = docs.sparkSession.range(rows).select(
        F.explode(F.array(digest, F.translate(F.base64(F.unhex(digest)), "=", ""))).alias("value"), F.lit(True).alias("secret"))
    return words.union(random)


def pair_weights(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of every pair of symbols, from labelled samples (value, secret).

    Each class is a first-order Markov chain over the 28 symbols, with one added to every count.
    """
    symbols = pair_symbols(F.col("value"))
    pairs = samples.select("secret", symbols.alias("s")).where("length(s) > 1").select(
        "secret", F.explode(F.expr("transform(sequence(1, length(s) - 1), i -> substring(s, i, 2))")).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).where(
        F.col("pair").rlike(f"^[{SYMBOLS}]{{2}}$")).collect()}
    weights = []
    for a in SYMBOLS:
        total = {label: sum(counts.get((label, a + b), 0) + 1 for b in SYMBOLS) for label in (True, False)}
        for b in SYMBOLS:
            chance = [(counts.get((label, a + b), 0) + 1) / total[label] for label in (True, False)]
            weights.append(math.log(chance[0] / chance[1]))
    return weights


def randomness(value: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; positive where it looks random."""
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    places = F.transform(F.split(pair_symbols(value), ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1),
                       lambda a, b: F.get(table, a * len(SYMBOLS) + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, w: total + F.coalesce(w, F.lit(0.0))) / F.greatest(F.size(pairs), F.lit(1))


def looks_random(value: Column, weights: list[float]) -> Column:
    """Whether a string looks random as a whole, or a long part of it between / _ and - does, such as a key behind a path."""
    parts = F.filter(F.split(value, "[/_-]"), lambda p: F.length(p) >= LEAST_PART)
    return (randomness(value, weights) >= THRESHOLD) | F.exists(parts, lambda p: randomness(p, weights) >= THRESHOLD)


def secret_spans(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """All columns of `docs` and `secret_spans`: array of start, rank, end and kind, by start and listed kind.

    Places are code points, ends are exclusive. Strings of the patterns always count; a further
    string of 20 characters or more counts as `random` if the models say so and no pattern covers
    any of it. Null and empty texts have no spans; repeated rows and rows without a key each get their
    own. An input column `secret_spans` is replaced. The cost grows with a text's length and matches,
    not with their square.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.filter(F.concat(located(body, ASSIGN, "assign"), located(body, ACCESS, "access"), located(body, HEX, "hex")),
                    lambda m: (m["kind"] != "assign") | (m["value"] >= LEAST_VALUE))

    def further(blocks: Column) -> Column:
        def free(m: Column) -> Column:
            def meets(b: Column) -> Column:
                return (b["start"] < m["end"]) & (m["start"] < b["end"])
            return ~F.exists(blocks, lambda b: meets(b) & F.exists(b["matches"], meets))
        return F.filter(located(body, CANDIDATE, "random"), lambda m: free(m) & looks_random(m["own"], weights))

    def bounds(block: Column) -> Column:
        return F.struct(F.array_min(F.transform(block, lambda m: m["start"])).alias("start"),
                        F.array_max(F.transform(block, lambda m: m["end"])).alias("end"), block.alias("matches"))

    spans = with_value(F.sort_array(base), lambda b: F.concat(b, with_value(F.transform(in_blocks(b), bounds), further)))
    return docs.withColumn("secret_spans", F.transform(
        F.sort_array(spans), lambda m: F.struct(m["start"].alias("start"), m["rank"].alias("rank"), m["end"].alias("end"), m["kind"].alias("kind"))))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by a mark.

    spans: sorted by start. A block of them rewrites only its own stretch of the text.
    """
    def rewritten(block: Column) -> Column:
        first = block[0]["before"]
        stretch = F.substring(text, first + 1, F.greatest(F.array_max(F.transform(block, lambda m: m["span"]["start"])) - first, F.lit(0)))

        def piece(stretch: Column) -> Column:
            return F.array_join(F.transform(block, lambda m: F.when(m["span"]["start"] >= m["before"], F.concat(F.substring(
                stretch, m["before"] - first + 1, m["span"]["start"] - m["before"]), F.lit(mark))).otherwise("")), "")
        return with_value(stretch, piece)

    def clean(spans: Column) -> Column:
        ends = F.transform(spans, lambda m: m["end"])
        steps = F.arrays_zip(spans.alias("span"), over_earlier(ends, lambda a, b: F.greatest(a, b)).alias("before"))
        rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
        return F.when(F.size(spans) > 0, F.concat(
            F.array_join(F.transform(with_value(steps, in_blocks), rewritten), ""), rest)).otherwise(text)

    return with_value(spans, clean)
