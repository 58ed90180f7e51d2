"""Removing runs of lines that repeat across a corpus, by winnowing.

A run is ``run_lines`` lines, or fewer that hold a passage of ``run_words`` words.
Each is known by its fingerprint, the least of its line hashes, so equal runs
always have equal fingerprints. Only runs whose
fingerprint stands at several places are looked at further: each place is
extended to the runs before and after it, and a run whose lines stood earlier
is deleted. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.llm.texts import with_text_replaced
from clinistar.session import materialize

RUN_LINES = 3
# Fewer lines are a run too if they hold so many words; short ones repeat in clean text.
RUN_WORDS = 50
# Ideographs are written without spaces, so each counts as a word.
WORD = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]+"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _runs(docs: DataFrame, run_lines: int, run_words: int) -> DataFrame:
    """Each run of lines: its document, start and end, its fingerprint with the
    fingerprint's line, and a hash of all its lines."""
    lines = F.transform(_lines(F.col("text")), lambda x: F.struct(
        F.when(F.trim(x) != "", F.xxhash64(x)).otherwise(0).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words")))

    def runs(x: Column) -> Column:
        def of(n: int) -> Column:
            at = F.when(F.size(x) >= n, F.sequence(F.lit(0), F.size(x) - n)).otherwise(F.array().cast("array<int>"))
            if n < run_lines:
                at = F.filter(at, lambda i: sum(F.get(x, i + k)["words"] for k in range(n)) >= run_words)
            return F.transform(at, lambda i: F.struct(i.alias("start"), F.slice(x["hash"], i + 1, n).alias("lines")))

        return F.concat(*(of(n) for n in range(1, run_lines + 1)))

    found = docs.select("doc_id", F.explode(F.get(F.transform(F.array(lines), runs), F.lit(0))).alias("run"))
    least = F.array_min("run.lines")
    return (found.where(F.exists("run.lines", lambda x: x != 0))
            .select("doc_id", "run.start", (F.col("run.start") + F.size("run.lines")).alias("end"),
                    least.alias("fingerprint"), F.xxhash64("run.lines").alias("run"),
                    (F.col("run.start") + F.array_position("run.lines", least) - 1).cast("int").alias("line")))


def repeated_runs(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, start, end`` of every run of lines that also starts earlier."""
    runs = materialize(_runs(docs.select("doc_id", "text"), run_lines, run_words))
    place = F.struct("doc_id", "line")
    several = (runs.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
               .where(~F.col("first").eqNullSafe(F.col("last"))).select("fingerprint"))
    extended = runs.join(several, "fingerprint", "left_semi")
    start = F.struct("doc_id", "start")
    first = (extended.groupBy("fingerprint", "run").agg(F.min(start).alias("first"), F.max(start).alias("last"))
             .where(~F.col("first").eqNullSafe(F.col("last"))).select("fingerprint", "run", "first"))
    return extended.join(first, ["fingerprint", "run"]).where(start > F.col("first")).select(
        "doc_id", "start", "end")


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the lines of runs that also stand earlier.

    A line goes if it lies in ``run_lines`` consecutive lines, not all blank, or in
    fewer with ``run_words`` words together, that also start earlier: in a document
    of smaller ``doc_id`` or further up in the same one. Runs are judged on the
    input, and may overlap. Null and empty texts stay as they are; a text may end up
    empty. Rows sharing a ``doc_id`` are taken as one document. All columns are kept.
    """
    line = F.explode(F.sequence("start", F.col("end") - 1)).alias("line")
    gone = (repeated_runs(docs, run_lines, run_words).select("doc_id", line)
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("gone")))

    def kept(lines: Column) -> Column:
        def before(line: Column, i: Column) -> Column:  # the lines since the last one that goes
            start = F.when(i == 0, 0).otherwise(F.get(F.col("gone"), i - 1) + 1)
            return F.slice(lines, start + 1, line - start)

        rest = F.element_at("gone", -1) + 1
        return F.concat(F.flatten(F.transform("gone", before)),
                        F.slice(lines, rest + 1, F.greatest(F.size(lines) - rest, F.lit(0))))

    text = F.get(F.transform(F.array(_lines(F.col("text"))), lambda x: F.array_join(kept(x), "\n")), F.lit(0))
    return with_text_replaced(docs, gone, F.when(F.col("gone").isNull(), F.col("text")).otherwise(text))
