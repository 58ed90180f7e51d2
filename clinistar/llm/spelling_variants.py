"""Groups of words that differ by one letter, each led by its common spelling.

Every word, marked at its end, is written in all rotations. Behind an edited letter
the rest of the word stands in front, so two spellings share all of a rotation but
its last letter (replaced), or one's whole rotation begins the other's (inserted or
deleted). Sorted rotations bring them together, at most one word a letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.session import materialize

END = "\0"  # marks a word's end; no word holds it
# Rotations of a word take its length squared; longer words meet by their halves.
LONG = 64


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``text``, its A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _best(n, word):
    """Orders words by falling count, then by their letters; its minimum is the best."""
    return F.struct((-n).alias("less"), word.alias("word"))


def _short_neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` over groups of rotations that agree but for one letter."""
    size, w = F.length("word"), F.col("word")
    piece = lambda a, b: w.substr(a, b)
    # Without letter i: what follows it, the end mark, what precedes it.
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(piece(i + 1, size), F.lit(END), piece(F.lit(1), i - 1)).alias("rotation"),
        piece(i, F.lit(1)).alias("letter"),
        # Deleting any letter of a run gives one word; only the first counts.
        ((i == 1) | (piece(i - 1, F.lit(1)) != piece(i, F.lit(1)))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(piece(i + 1, size), F.lit(END), piece(F.lit(1), i)).alias("rotation"),
        F.lit("").alias("letter"), F.lit(True).alias("first")))
    rotations = words.select("n", F.explode(F.concat(cut, whole)).alias("r")).select("n", "r.*")
    met = (rotations.withColumn("members", F.count("*").over(Window.partitionBy("rotation"))).where("members > 1")
           .withColumn("word", F.concat(F.substring_index("rotation", END, -1), "letter", F.substring_index("rotation", END, 1)))
           .groupBy("rotation").agg(F.collect_list(F.struct(_best(F.col("n"), F.col("word")).alias("best"), "letter", "first"))
                                    .alias("group")))
    # A group holds at most one word for each letter and one without it.
    whole_word = lambda x: x["letter"] == ""
    near = lambda x: F.filter("group", lambda y: (y["best"] != x["best"]) & F.when(
        whole_word(x), y["first"]).otherwise(~whole_word(y) | x["first"]))
    each = met.select(F.explode(F.transform(F.array_sort("group"), lambda x: F.struct(
        x["best"]["word"].alias("word"), near(x).alias("near")))).alias("m")).where(F.size("m.near") > 0)
    return each.select("m.word", F.size("m.near").cast("long").alias("n_near"), F.array_min("m.near")["best"].alias("best"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for pairs with a word over :data:`LONG` letters.

    One edit leaves the first or the last half of the shorter word as it was.
    """
    size, w = F.length("word"), F.col("word")
    half = lambda n: F.floor(n / 2).cast("int")
    ends = lambda n: F.array(F.struct(n.alias("of"), F.lit(0).alias("end"), w.substr(F.lit(1), half(n)).alias("part")),
                             F.struct(n.alias("of"), F.lit(1).alias("end"), w.substr(size - half(n) + 1, half(n)).alias("part")))
    keyed = words.where(size >= LONG).select("word", "n", F.explode(F.concat(ends(size), ends(size - 1))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    pairs = (a.join(b, F.col("a.key") == F.col("b.key"))
             .where((F.greatest(F.length("a.word"), F.length("b.word")) > LONG) & (F.col("a.word") != F.col("b.word")))
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select("a.word", _best(F.col("b.n"), F.col("b.word")).alias("best")).distinct())
    return pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each chain of ``word, form`` leads to.

    Counts rise tenfold with each step, so a chain is short, and each turn doubles what it spans.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(on, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_variants(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the common spelling it is likely a variant of.

    ``occurrences`` has a row with a ``word`` for each place it stands at; a null is none,
    and other columns are left out. Words have ``min_letters`` code points and ``min_count``
    occurrences at least. Words are near that differ by one inserted, deleted or replaced
    code point. Returns ``word, form, root, n, n_near, form_n``: ``form`` is the near word
    with most occurrences (ties: the least in code-point order) if it has ``ratio`` times
    the word's, else null; ``root`` is where following forms ends, the word itself without one.
    """
    words = materialize(occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count))
    near = (_short_neighbours(words.where(F.length("word") <= LONG)).unionByName(_long_neighbours(words))
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    form_n = -F.col("best.less")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("form_n"))).alias("led")))
    roots = _roots(judged.where("led is not null").select("word", "led.form"))
    return judged.join(roots, "word", "left").select(
        "word", "led.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "led.form_n")
