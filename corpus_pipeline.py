"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, folder) and works on all that its predecessor
kept; ``folder`` holds the tables it needs beside the documents.  All but the
last return documents with the columns they came with, extra ones included.
Missing and empty texts, repeated ids and repeated rows are handled as each
stage says, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import toxicity
from grantscope.llm.decontamination import benchmark_leaks
from grantscope.llm.near_duplicates import near_duplicate_groups
from grantscope.llm.packing import pack_documents
from grantscope.llm.repeated_lines import without_repeated_runs
from grantscope.llm.storage import read_table, saved
from grantscope.llm.tokenizing import tokenizer_path

TOXIC_FROM = 0.3
# Tells rows apart while copies are removed; no table has a column of this name.
ROW = "_near_duplicate_row"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``rejected`` (doc_id) names; those without a doc_id stay."""
    return docs.join(rejected.distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not find toxic.

    Every row is judged by its own text; a missing one counts as empty.
    """
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity("text", model) < TOXIC_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the runs of lines that earlier ones hold.

    Missing texts stay missing.  Where documents state their length in
    ``n_chars``, it follows the text.
    """
    left = without_repeated_runs(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by doc_id and text: a repeated id loses no other text,
    and one of several identical rows stays.  All texts without words are near
    duplicates of one another.
    """
    row = F.struct("doc_id", F.md5("text").alias("digest"))
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)).distinct()
    return (docs.withColumn(ROW, row).join(copies.hint("shuffle_hash"), ROW, "left_anti")
            .dropDuplicates([ROW]).select(docs.columns))


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.

    All rows of an id go if one of them holds an item; rows without an id stay.
    """
    return _without(docs, benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, with their ids, placed in sequences of 1024 tokens.

    Every row is packed; a missing or empty text is its end token alone.
    """
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
