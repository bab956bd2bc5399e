"""Removing runs of lines that earlier documents already hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.storage import saved

MIN_WORDS = 25


def _document_key():
    # Rows that agree in id and text are one document.
    return F.xxhash64("doc_id", "text")


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """Every line as (doc_id, key, line, name, words); equal lines have equal names."""
    # The key has a step of its own: beside the lines, every line would hash the whole text again.
    return (docs.select("doc_id", "text", _document_key().alias("key"))
            .select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .select("doc_id", "key", "line", F.xxhash64("content").alias("name"),
                    F.greatest(F.regexp_count("content", F.lit(r"\S+")), F.lit(1)).cast("long").alias("words")))


def _least_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` that begin, and those that end, at each line.

    Together they cover every line of any longer run.  Runs are looked for among
    consecutive rows of ``lines`` only.  An empty line counts as one word.
    """
    rows = Window.partitionBy("key").orderBy("line")
    placed = (lines.withColumn("island", F.col("line") - F.row_number().over(rows))
              .withColumn("through", F.sum("words").over(rows)).withColumn("before", F.col("through") - F.col("words")))
    onward = Window.partitionBy("key", "island").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("key", "island").orderBy("through").rangeBetween(1 - min_words, 0)
    runs = placed.select(
        "doc_id", "key", "line",
        F.sum("words").over(onward).alias("onward_words"), F.count("*").over(onward).cast("int").alias("onward"),
        F.sum("words").over(back).alias("back_words"), F.count("*").over(back).cast("int").alias("back"))
    beginning = runs.where(F.col("onward_words") >= min_words).selectExpr("doc_id", "key", "line AS start", "onward AS size")
    ending = runs.where(F.col("back_words") >= min_words).selectExpr("doc_id", "key", "line - back + 1 AS start", "back AS size")
    return beginning.union(ending).distinct()


def _doubled(ranks: DataFrame, reach: int) -> DataFrame:
    """From the order of all runs of ``reach`` lines, that of the repeated runs twice as long.

    A run is its two halves, so their ranks order it.  Distinct pairs of ranks
    are sorted and numbered; pairs that occur once need no further look.
    """
    rows = Window.partitionBy("key").orderBy("line")
    halves = (ranks.select("*", F.lead("rank", reach).over(rows).alias("next"), F.lead("line", reach).over(rows).alias("at"))
              .where(F.col("at") == F.col("line") + reach))
    order = saved(halves.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
                  .select("rank", "next", F.monotonically_increasing_id().alias("longer")), "run-order")
    return halves.join(order, ["rank", "next"]).select("key", "line", F.col("longer").alias("rank"))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, as (key, lines): those in a run that occurs earlier in the corpus.

    The lines of all documents form sequences whose suffixes are sorted by
    prefix doubling: runs of one line, then of two, four and so on get ranks in
    their order, and runs that no other equals drop out.  Suffixes that share
    a prefix are neighbours in that order; each such interval is one repeated
    run.  A run of any length is named by the ranks of the two power-of-two runs
    that cover it.  Its first occurrence, by doc_id and line, stays.
    """
    lines = saved(_numbered_lines(docs), "lines")
    repeated = lines.groupBy("name").count().where("count > 1").select("name")
    lines = saved(lines.join(repeated, "name", "left_semi").dropDuplicates(["key", "line"]), "repeated-lines")
    runs = saved(_least_runs(lines, min_words), "runs")
    longest = runs.agg(F.max("size")).first()[0] or 0
    ranks, reach, later = lines.select("key", "line", F.col("name").alias("rank")), 1, []
    while reach <= longest:
        first = ranks.select("key", F.col("line").alias("start"), F.col("rank").alias("a"))
        last = ranks.select("key", F.col("line").alias("end"), F.col("rank").alias("b"))
        named = (runs.where(F.col("size").between(reach, 2 * reach - 1)).withColumn("end", F.col("start") + F.col("size") - reach)
                 .join(first, ["key", "start"]).join(last, ["key", "end"])
                 .select("a", "b", "size", "key", "start", F.struct("doc_id", "key", "start").alias("place")))
        earliest = named.groupBy("a", "b", "size").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
        later.append(named.join(earliest, ["a", "b", "size"]).where(~F.col("place").eqNullSafe(F.col("earliest")))
                     .select("key", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("line")))
        if 2 * reach <= longest:
            ranks = saved(_doubled(ranks, reach), "ranks")
        reach *= 2
    if not later:
        later = [lines.select("key", "line").limit(0)]
    return reduce(DataFrame.union, later).groupBy("key").agg(F.collect_set("line").alias("lines"))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents whose text lacks every run of lines that an earlier document, or line, holds.

    A run counts once it has at least ``min_words`` words; shorter repetitions,
    such as headings and licence notes, stay.  All columns and rows are kept and
    only ``text`` changes.  A missing text stays missing, and a document that
    held nothing new keeps an empty one.  Documents without a doc_id count as
    the earliest; rows equal in doc_id and text are one document.
    """
    deleted = later_copies(docs, min_words).withColumnRenamed("key", "document_key")
    rows = docs.select(F.struct("*").alias("document"), _document_key().alias("document_key"))

    def without_deleted(lines):
        # A set difference of line numbers takes time in proportion to a text's lines.
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    kept = F.transform(F.array(F.split("document.text", "\n")), without_deleted)[0]
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(kept)
    return (rows.join(deleted.hint("shuffle_hash"), "document_key", "left")
            .select(F.col("document").withField("text", text).alias("document")).select("document.*"))
