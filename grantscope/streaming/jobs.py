"""Incremental jobs: yearly counts, the inventor link table and the patents table.

Each job takes streaming DataFrames of raw extract lines (declared text
schemas, arriving in ``line_no`` order) and a state folder in shared storage.
Spark's checkpoint in that folder records which input has been processed and
the per-key state, so a job stopped at any point resumes where it left off;
every sink write is keyed by micro-batch id and replay-safe.

The results equal the batch jobs over the whole input:

* ``yearly_trends``: a patent counts once, under the year of the line that
  decides it (its first grant line dated 2000-2025), and only if that line
  has a title.  Abstracts and applications cannot change that decision, so
  only the grant stream feeds this job.
* ``patent_inventors``: one link per patent and inventor, positioned by the
  first mention, against a finished patents table.
* ``patents``: grant decisions, first abstracts and first applications are
  each kept as their first lines arrive, and are merged into the stored
  patents table by ``patent_id``.  A batch adds what it brought; the parts
  of a patent meet when the table is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.functions import nullify_missing, parse_integer_text, parse_iso_date
from grantscope.plans.cleaning import in_year_window, typed_grant_lines
from grantscope.schemas import PATENT_INVENTORS, PATENTS
from grantscope.streaming.first_arrivals import BatchLog, HighWaterMarks, first_line_per_key, new_keys
from grantscope.streaming.merged_table import MergedTable

# Rows that micro-batches store, as declared types: a batch may hold none.
SNAPSHOT_COLUMNS = "year int, patent_type string, patents long"
LINK_COLUMNS = "patent_id string, inventor_id string, inventor_sequence int"
# A patent's columns as they arrive: from its grant line, its abstract and its application.
PATENT_COLUMNS = ("patent_id string, title string, abstract string, filing_date date, grant_date date, year int, "
                  "patent_type string, num_claims int, withdrawn tinyint")


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a streaming query whose stateful operators use ``state_partitions`` partitions.

    The count is fixed by the first run and kept in the checkpoint; choose it
    for the number of keys the state will hold, not for the session's batch
    jobs.  The session setting is only changed while the query is created.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _start(emitted: DataFrame, sink, state_dir: str, available_now: bool = True,
           state_partitions: int | None = None) -> StreamingQuery:
    writer = (
        emitted.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state_partitions(writer, emitted.sparkSession, state_partitions)


def _grant_decisions(grant_lines: DataFrame) -> DataFrame:
    """Per patent id, the first grant line dated within the window, with its typed fields."""
    return first_line_per_key(
        in_year_window(typed_grant_lines(grant_lines)), ["patent_id"],
        ["title", "grant_date", "year", "patent_type", "num_claims", "withdrawn"],
    )


# ------------------------------------------------------------------ yearly counts
def start_yearly_trends(spark: SparkSession, grant_lines: DataFrame, state_dir: str,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``(year, patent_type) -> patents`` current; read it with :func:`read_yearly_trends`."""
    state_dir = state_dir.rstrip("/")
    marks = HighWaterMarks(spark, f"{state_dir}/marks")
    snapshots = BatchLog(spark, f"{state_dir}/snapshots", SNAPSHOT_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        decided = new_keys(batch, marks.before(batch_id), "grants")
        delta = decided.where(F.col("title").isNotNull()).groupBy("year", "patent_type").agg(
            F.count(F.lit(1)).alias("patents"))
        previous = snapshots.read(before=batch_id)
        if previous is not None:
            last = previous.agg(F.max("batch_id")).first()[0]
            previous = previous.where(F.col("batch_id") == last).drop("batch_id") if last is not None else None
        merged = delta if previous is None else previous.unionByName(delta)
        snapshot = merged.groupBy("year", "patent_type").agg(F.sum("patents").cast("long").alias("patents"))
        snapshots.write(snapshot.coalesce(1), batch_id)
        marks.record(batch, "grants", "line_no", batch_id)

    return _start(_grant_decisions(grant_lines), sink, state_dir, available_now, state_partitions)


def read_yearly_trends(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current yearly counts: patents and distinct patent types per year."""
    snapshots = BatchLog(spark, f"{state_dir.rstrip('/')}/snapshots", SNAPSHOT_COLUMNS).read()
    schema = "year int, patent_count bigint, patent_types bigint"
    if snapshots is None:
        return spark.createDataFrame([], schema)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return (
        snapshots.where(F.col("batch_id") == last)
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.sum("patents").cast("long").alias("patent_count"),
             F.count("patent_type").cast("long").alias("patent_types"))
        .orderBy("year")
    )


# ------------------------------------------------------------------ inventor links
def start_inventor_links(spark: SparkSession, mention_lines: DataFrame, kept_patent_ids: DataFrame,
                         state_dir: str, available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Maintain the patent-inventor link table from streaming inventor mentions.

    ``kept_patent_ids`` is the finished patents table (static); mentions on
    other patents and mentions without an inventor id are ignored.
    """
    state_dir = state_dir.rstrip("/")
    marks = HighWaterMarks(spark, f"{state_dir}/marks")
    links = BatchLog(spark, f"{state_dir}/links", LINK_COLUMNS)
    counted = (
        mention_lines.select(
            "line_no", "patent_id", nullify_missing("inventor_id").alias("inventor_id"),
            nullify_missing("inventor_sequence").alias("inventor_sequence"),
        )
        .where(F.col("inventor_id").isNotNull())
        .join(kept_patent_ids.select("patent_id"), "patent_id", "left_semi")
    )
    emitted = first_line_per_key(counted, ["patent_id", "inventor_id"], ["inventor_sequence"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch, marks.before(batch_id), "mentions")
        links.write(fresh.select(
            "patent_id", "inventor_id", parse_integer_text("inventor_sequence").alias("inventor_sequence")
        ), batch_id)
        marks.record(batch, "mentions", "line_no", batch_id)

    return _start(emitted, sink, state_dir, available_now, state_partitions)


def read_inventor_links(spark: SparkSession, state_dir: str) -> DataFrame:
    stored = BatchLog(spark, f"{state_dir.rstrip('/')}/links", LINK_COLUMNS).read()
    if stored is None:
        return spark.createDataFrame([], PATENT_INVENTORS)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in PATENT_INVENTORS.fields])


# ------------------------------------------------------------------ patents merge
def _patents_table(spark: SparkSession, state_dir: str) -> MergedTable:
    return MergedTable(spark, f"{state_dir.rstrip('/')}/patents", "patent_id", PATENT_COLUMNS)


def start_patents_upsert(spark: SparkSession, grant_lines: DataFrame, abstract_lines: DataFrame,
                         application_lines: DataFrame, state_dir: str, available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Merge arriving grant, abstract and application lines into the stored patents table."""
    marks = HighWaterMarks(spark, f"{state_dir.rstrip('/')}/marks")
    table = _patents_table(spark, state_dir)

    grants = _grant_decisions(grant_lines)
    abstracts = first_line_per_key(
        abstract_lines.select("line_no", nullify_missing("patent_id").alias("patent_id"),
                              nullify_missing("patent_abstract").alias("abstract"))
        .where(F.col("patent_id").isNotNull()), ["patent_id"], ["abstract"])
    applications = first_line_per_key(
        application_lines.select("line_no", nullify_missing("patent_id").alias("patent_id"),
                                 parse_iso_date(nullify_missing("filing_date")).alias("filing_date"))
        .where(F.col("patent_id").isNotNull()), ["patent_id"], ["filing_date"])
    firsts = [first.withColumn("stream", F.lit(stream))
              for stream, first in (("grant", grants), ("abstract", abstracts), ("application", applications))]
    emitted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), firsts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fresh = new_keys(batch, marks.before(batch_id), F.col("stream"))
            table.add(fresh.select(*PATENTS.fieldNames()), batch_id)
            marks.record(batch, F.col("stream"), "line_no", batch_id)
        finally:
            batch.unpersist()

    return _start(emitted, sink, state_dir, available_now, state_partitions)


def read_patents(spark: SparkSession, state_dir: str) -> DataFrame:
    """The patents whose deciding grant line has a title, with all that has arrived for them."""
    return _patents_table(spark, state_dir).read().where(F.col("title").isNotNull()).select(*PATENTS.fieldNames())
