"""Quality rules: text statistics, fixed limits, and robust outliers.

Documents past the fixed limits fail. The others are compared with their like:
per language and source, the minimum-covariance-determinant estimate finds the
mean and covariance of the most typical three quarters of the documents, and a
document too far from them (by Mahalanobis distance) is rejected. Everything
runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# The share of a group that its estimate rests on, the scale that makes up for the
# share left out (five normal variables), and the refinements made.
TYPICAL_SHARE, SCALE, STEPS = 0.75, 1.41, 4
# Groups with fewer documents are pooled by language; smaller pools reject nothing.
LEAST_DOCUMENTS = 50
# A squared distance that one in many millions of normal documents passes; text statistics have longer tails.
FARTHEST = 60.0
# The least deviation assumed of each measure: differences below it are no sign of bad text.
LEAST_DEVIATION = (0.5, 0.1, 0.5, 0.5, 0.1)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_words(words: Column) -> Column:
    """How many words stand in a 3-word window that the text holds more than once."""
    def covered(starts: Column) -> Column:
        return _total(F.transform(starts, lambda x, i: F.when(i == 0, 3).otherwise(
            F.least(F.lit(3), x - F.get(starts, i - 1))).cast("long")))

    def repeated(windows: Column) -> Column:  # sorted, so equal windows are neighbours
        same = F.filter(windows, lambda x, i: F.coalesce(F.get(windows, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 3, F.greatest(F.size(h), F.lit(1))), lambda last, i: F.struct(
            F.xxhash64(F.get(h, i), F.get(h, i + 1), last).alias("h"), i.alias("i")))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(F.sort_array(_let(hashes, windows)), repeated), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts the rules use; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\n\x0b\f\r", "") != "")
    return docs.select(
        *(c for c in docs.columns if c != "text"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "w.*").drop("w")


def _measures() -> list[Column]:
    """The statistics on scales where typical documents spread evenly."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log1p(n), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.log1p(1000 * F.col("n_symbols") / n),
            F.log1p("n_dup_lines"), F.col("n_repeat_words") / n]


P = range(len(LEAST_DEVIATION))
PAIRS = [(i, j) for i in P for j in P if j <= i]


def _estimates(groups: DataFrame) -> DataFrame:
    """Mean (``m0``...) and the covariance's lower triangular root (``l00``...)
    from each group's sums (``n``, ``s0``..., ``s00``...)."""
    out = groups.select("pool", *((F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in P), *(
        (SCALE * F.greatest(F.col(f"s{i}{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") ** 2, F.lit(0.0))
         + LEAST_DEVIATION[i] ** 2 if i == j else
         SCALE * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") ** 2)).alias(f"c{i}{j}")
        for i, j in PAIRS))
    for i, j in sorted(PAIRS, key=lambda x: x[::-1]):  # column by column
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("pool", *(f"m{i}" for i in P), *(f"l{i}{j}" for i, j in PAIRS))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance ``d`` (null without an estimate)."""
    out = rows.join(estimates, "pool", "left")
    for i in P:
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"z{k}"), range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, reduce(lambda a, b: a + b, (F.col(f"z{i}") ** 2 for i in P)).alias("d"))


def _typical(distances: DataFrame) -> DataFrame:
    """Sums over the nearest :data:`TYPICAL_SHARE` of each group, to whole steps of distance."""
    steps = distances.groupBy("pool", F.floor(8 * F.log2(F.col("d") + 1e-3)).alias("step")).agg(
        F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in P),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in PAIRS))
    group = Window.partitionBy("pool")
    before = F.coalesce(F.sum("n").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = (steps.withColumn("before", before).withColumn("all", F.sum("n").over(group))
            .where((F.col("before") < TYPICAL_SHARE * F.col("all")) & (F.col("all") >= LEAST_DOCUMENTS)))
    return kept.groupBy("pool").agg(*(F.sum(c).alias(c) for c in steps.columns if c not in ("pool", "step")))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Takes ``doc_id, text, lang, source``; returns ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``, one row per
    input row. Texts under 50 words, or with over half their words in repeated
    3-word windows, fail; so null and empty texts fail. A null language or
    source is a group of its own. Distances at most :data:`FARTHEST` are kept.
    """
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    stats = materialize(stats)
    lang, source = (F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source"))
    sizes = (stats.where(~F.col("base_failed")).groupBy(lang.alias("lang_"), source.alias("source_"))
             .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS))
    rows = stats.join(sizes, (lang == F.col("lang_")) & (source == F.col("source_")), "left").select(
        *(c for c in stats.columns if c not in ("lang", "source")),
        F.struct(lang.alias("lang"), F.col("source_").alias("source"), F.col("n").isNull().alias("pooled")).cast("string")
        .alias("pool"), *(x.cast("double").alias(f"x{i}") for i, x in enumerate(_measures())))
    rows = materialize(rows)
    judged = rows.where(~F.col("base_failed"))
    # Start from the middle of each measure: distances in median absolute deviations.
    middle = judged.groupBy("pool").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in P))
    start = judged.join(middle, "pool").withColumn("d", reduce(lambda a, b: a + b, (
        ((F.col(f"x{i}") - F.col(f"m{i}")) / LEAST_DEVIATION[i]) ** 2 for i in P)))
    estimates = materialize(_estimates(_typical(start)))
    for _ in range(STEPS):
        estimates = materialize(_estimates(_typical(_distances(judged, estimates))))
    far = F.coalesce(F.col("d") > FARTHEST, F.lit(False))
    return _distances(rows, estimates).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), F.col("d").alias("distance"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    kept = judge(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")
