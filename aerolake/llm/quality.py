"""Quality rules: plain limits, then robust multivariate outliers within each language and source.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import kept

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Share of a group whose covariance has the least determinant, and what makes it consistent for normal data in 5 dimensions.
CORE_SHARE = 0.75
CONSISTENCY = 1.41
# 99.99 % point of the chi-squared distribution with 5 degrees of freedom.
CUT = 25.74
# Typical spread of each statistic that is never an outlier by itself; keeps constant statistics harmless.
FLOORS = (0.5, 0.15, 0.5, 0.5, 0.5)
# A group's moments are joined by those of this many typical documents of its language.
SHARED_DOCS = 50
STEPS = 5
P = len(FLOORS)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) to `docs`.

    Words stand between ASCII white space. A repeated word lies in a window of three words that
    occurs at least twice in the text. Null texts count as empty. Windows are compared by 64-bit
    hashes; sorting them with their places finds the repeated ones.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", F.regexp_extract_all(body, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).withColumn(
        "_lines", F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""case when size(_words) > 2 then transform(slice(_words, 1, size(_words) - 2),
            (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))) end""")}).drop("_words", "_lines")
    placed = counted.withColumn("_sorted", F.expr("""case when size(array_distinct(_windows)) < size(_windows) then
        sort_array(transform(_windows, (h, i) -> struct(h, i))) end""")).drop("_windows")
    twice = placed.withColumn("_places", F.expr("""sort_array(transform(filter(_sorted, (x, i) ->
        x.h <=> get(_sorted, i - 1).h or x.h <=> get(_sorted, i + 1).h), x -> x.i))""")).drop("_sorted")
    covered = F.expr("""aggregate(transform(_places, (p, i) -> least(3, coalesce(get(_places, i + 1) - p, 3))), 0L, (n, x) -> n + x)""")
    return twice.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_places")


def transformed() -> list[Column]:
    """The statistic vector: logarithms of length, mean word length and shares of symbols, repeated lines and words."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(words), F.log(chars / words), F.log1p(100 * F.col("n_symbols") / chars),
            F.log1p(100 * F.col("n_dup_lines") / words), F.log1p(100 * F.col("n_repeat_words") / words)]


def moments() -> list[Column]:
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in range(P) for j in range(i + 1)]
    return [F.count("*").cast("double").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(P)), *products]


def shapes(sums: DataFrame) -> DataFrame:
    """Centre c, whitening matrix w and log-determinant for every row of moments per start, language and source.

    The moments of the language, scaled to SHARED_DOCS documents, join those of the group. The
    whitening matrix is the inverse of the covariance's Cholesky factor.
    """
    names = [c for c in sums.columns if c == "n" or c[0] == "s" and c[1:].isdigit()]
    language = Window.partitionBy("start", "lang")
    share = F.lit(float(SHARED_DOCS)) / F.sum("n").over(language)
    frame = sums.select("start", "lang", "source", *[(F.col(c) + share * F.sum(c).over(language)).alias(c) for c in names])
    frame = frame.withColumns({f"c{i}": F.col(f"s{i}") / F.col("n") for i in range(P)})
    for i in range(P):
        for j in range(i + 1):
            cell = CONSISTENCY * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"c{i}") * F.col(f"c{j}"))
            cell = cell + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                cell = cell - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            frame = frame.withColumn(f"l{i}{j}", F.sqrt(F.greatest(cell, F.lit(1e-9))) if i == j else cell / F.col(f"l{j}{j}"))
    for i in range(P):
        for j in range(i, -1, -1):
            inner = F.lit(1.0) if i == j else -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            frame = frame.withColumn(f"w{i}{j}", inner / F.col(f"l{i}{i}"))
    volume = sum((F.log(f"l{i}{i}") for i in range(P)), F.lit(0.0))
    return frame.select("start", "lang", "source", volume.alias("volume"), *[f"c{i}" for i in range(P)],
                        *[f"w{i}{j}" for i in range(P) for j in range(i + 1)])


def distance() -> Column:
    """Squared Mahalanobis distance of x from the centre."""
    white = [sum((F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"c{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(P)]
    return sum((w * w for w in white), F.lit(0.0))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """`key`, the text statistics, `base_failed`, `distance` and `kept` for every row.

    Documents of fewer than 50 words, or with more than half of them repeated, fail the plain
    limits. The others of one language and source are compared with the core of their group: the
    minimum-covariance-determinant estimate, reached by concentration steps from two starts (all
    documents; those without symbols and repeated lines), of which the tighter one counts. A
    document beyond the 99.99 % distance is not kept. Core sets are cut at steps of a twelfth in
    distance, so that counts and sums per step are all that leaves a task. Null languages and
    sources form groups of their own, small groups lean on their language; other columns aren't read.
    """
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.to_json(F.struct(F.col(lang).alias("l"))), F.lit("")).alias("lang"),
                       F.coalesce(F.to_json(F.struct(F.col(source).alias("s"))), F.lit("")).alias("source"), F.col(text).alias("text"))
    measured = text_statistics(read).drop("text").withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    rows = kept(measured.withColumns({f"x{i}": x for i, x in enumerate(transformed())}))
    group = ["start", "lang", "source"]
    started = rows.where("not base_failed").withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    plain = (F.col("start") == 0) | ((F.col("n_symbols") == 0) & (F.col("n_dup_lines") == 0))
    found = kept(shapes(started.where(plain).groupBy(*group).agg(*moments())))
    nearer = Window.partitionBy(*group).orderBy("ring")
    for _ in range(STEPS):
        rings = started.join(found, group).withColumn("ring", F.floor(12 * F.log2(distance() + 1e-3))).groupBy(*group, "ring").agg(*moments())
        before = F.coalesce(F.sum("n").over(nearer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        core = rings.withColumn("before", before).withColumn("all", F.sum("n").over(Window.partitionBy(*group))).where(
            F.col("before") < CORE_SHARE * F.col("all"))
        sums = [c for c in rings.columns if c not in (*group, "ring")]
        found = kept(shapes(core.groupBy(*group).agg(*[F.sum(c).alias(c) for c in sums])))
    shape = [c for c in found.columns if c not in group]
    best = found.groupBy("lang", "source").agg(F.min_by(F.struct(*shape), F.struct("volume", "start")).alias("best")).select(
        "lang", "source", "best.*")
    judged = rows.join(best, ["lang", "source"], "left").withColumn("distance", F.when(~F.col("base_failed"), distance()))
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUT, F.lit(True))).alias("kept"))
