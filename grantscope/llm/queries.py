"""The corpus jobs as they run in production: whole tables in, one result table out."""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import language_model, quality, toxicity
from grantscope.llm.decontamination import benchmark_leaks
from grantscope.llm.labelled import held_out
from grantscope.llm.near_duplicates import near_duplicate_groups
from grantscope.llm.packing import pack_documents
from grantscope.llm.repeated_lines import without_repeated_runs
from grantscope.llm.secret_scan import scan_documents
from grantscope.llm.storage import read_table, saved
from grantscope.llm.surrogates import clashes, pseudonymised
from grantscope.llm.token_files import read_documents, write_token_files
from grantscope.llm.tokenizing import tokenizer_path
from grantscope.llm.vector_search import nearest_vectors, quantised
from grantscope.llm.whitening import whitened_components
from grantscope.session import new_run_dir


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by integer inner product."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of a quarter of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = held_out(folds=4, fold=2)
    model = toxicity.train(docs, labels.where(~held))
    return (docs.select("doc_id", held.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a model that never saw the labels of a third of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = held_out(folds=3, fold=1)
    model = quality.train(docs, labels.where(~held))
    return (docs.select("doc_id", held.alias("held_out"), quality.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data in it, and where those stand.

    The key lives for this run only, so nobody can map surrogates back.  The
    result is checked over the whole corpus: two entities never share a surrogate.
    """
    docs = read_table(spark, folder, "documents")
    replaced = saved(docs.select("doc_id", pseudonymised("text", token_bytes(32)).alias("new")).select("doc_id", "new.*"),
                     "pseudonymised")
    broken = clashes(replaced.select(F.explode("entities").alias("entity")).select("entity.*")).limit(5).collect()
    if broken:
        raise RuntimeError(f"surrogates are not one to one: {broken}")
    return replaced


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents hold."""
    return without_repeated_runs(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path(), path)
    return read_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, their digest, and all spans."""
    found = scan_documents(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest principal components of all, scaled to unit variance."""
    vectors = quantised(read_table(spark, folder, "embeddings"), scale=1024)
    return whitened_components(vectors.withColumn("vector", F.transform("vector", lambda x: x + 100_000)), components=8)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, by a language model that never saw a seventh of them."""
    held = F.coalesce(held_out(folds=7, fold=2), F.lit(False))
    return (language_model.scored(read_table(spark, folder, "documents"), ~held)
            .withColumn("held_out", held))
