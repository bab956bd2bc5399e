"""Loading the warehouse: six typed tables written parents first, resumably.

A load writes each table with one Spark job into its own folder.  Spark marks
a committed job with a ``_SUCCESS`` file, so a table is complete exactly when
its marker exists.  A rerun skips tables that are complete and hold rows and
rewrites any other (never started, interrupted, or empty), so stopping a load
at any point and running it again neither loses nor repeats a row.

Refused rows are kept beside the tables with a reason, and audit tables
record rows read from each extract, kept of it and written to each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import nullify_missing
from grantscope.plans import queries as q
from grantscope.plans.concurrent import run_all
from grantscope.plans.cleaning import CleanTables, in_year_window
from grantscope.plans.tables import EntityLookup
from grantscope.plans.validation import (
    grant_type_violations,
    link_key_rejects,
    repeated_company_links,
    warehouse_type_violations,
)
from grantscope.schemas import EXTRACT_NAMES, WAREHOUSE
from grantscope.sources.extracts import Extracts
from grantscope.sources.storage import write_finished
from grantscope.sources.text_files import read_csv, write_csv, write_single_csv

TABLE_ORDER = tuple(WAREHOUSE)
CHILD_PARENTS = {
    "patent_inventors": ("inventors", "inventor_id"),
    "patent_companies": ("companies", "company_id"),
}


class StoredTables(EntityLookup):
    """The warehouse tables as stored under one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.warehouse_dir = warehouse_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.warehouse_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE[name]).parquet(self.path(name))

    @cached_property
    def patents(self) -> DataFrame:
        return self.table("patents")

    @cached_property
    def patent_core(self) -> DataFrame:
        return self.patents.select("patent_id", "title", "grant_date", "year", "patent_type", "num_claims",
                                   "withdrawn")

    @cached_property
    def patent_years(self) -> DataFrame:
        return self.patents.select("patent_id", "year", "patent_type")

    @cached_property
    def kept_patent_ids(self) -> DataFrame:
        return self.patents.select("patent_id")

    @cached_property
    def inventors(self) -> DataFrame:
        return self.table("inventors")

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @cached_property
    def patent_inventors(self) -> DataFrame:
        return self.table("patent_inventors")

    @cached_property
    def patent_companies(self) -> DataFrame:
        return self.table("patent_companies")

    @cached_property
    def patent_classifications(self) -> DataFrame:
        return self.table("patent_classifications")


def holds_rows(spark: SparkSession, folder: str, schema) -> bool:
    """True when a committed table exists at ``folder`` with at least one row."""
    return write_finished(spark, folder) and not spark.read.schema(schema).parquet(folder).isEmpty()


def write_table(df: DataFrame, path: str, name: str, mode: str = "overwrite") -> int:
    """Write ``df`` to ``path`` in one job and return the rows written.

    The default replaces an unfinished earlier write of the same table; pass
    ``errorifexists`` where the folder must be new.
    """
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path, compression="zstd")
    return int(obs.get["rows"])


@dataclass
class LoadReport:
    """Outcome of one load: rows per table, which were skipped, and audit stages."""

    tables: dict[str, int] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    stages: list[tuple[str, int]] = field(default_factory=list)

    def table_counts(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.tables[name]) for name in TABLE_ORDER if name in self.tables]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")

    def stage_counts(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stages, "stage string, row_count bigint")


def extract_line_counts(extracts: Extracts, names=EXTRACT_NAMES) -> DataFrame:
    """Lines of every extract, repeats included, in one job."""
    frames = [extracts[n].agg(F.lit(n).alias("extract"), F.count(F.lit(1)).alias("rows")) for n in names]
    return reduce(DataFrame.unionByName, frames)


def kept_line_counts(clean: CleanTables) -> DataFrame:
    """Lines of each extract but the mentions that can take part in a table: dated in the window, or with an id."""
    lines = {name: clean.extracts[name] for name in EXTRACT_NAMES}
    kept = {"patent_grants": in_year_window(clean.grant_lines, clean.first_year, clean.last_year),
            "cpc_entries": lines["cpc_entries"].where("cpc_type = 'inventional'")}
    for name, key in (("patent_abstracts", "patent_id"), ("patent_applications", "patent_id"),
                      ("locations", "location_id"), ("wipo_entries", "patent_id")):
        kept[name] = lines[name].where(nullify_missing(key).isNotNull())
    return reduce(DataFrame.unionByName, [df.agg(F.lit(f"kept:{name}").alias("stage"), F.count("*").alias("row_count"))
                                          for name, df in kept.items()])


def stored_rows(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A small ordered result written as the headed file ``<name>.csv`` in ``folder`` and read back."""
    target = f"{folder}/{name}.csv"
    write_single_csv(df, target, f"{folder}/_staging-{name}")
    return read_csv(df.sparkSession, target, df.schema)


def store_clean_table(clean: CleanTables, name: str, folder: str) -> DataFrame:
    """Write one clean table into the new folder ``folder`` and return its stored rows.

    Beside patents stand the lines read and rows written (``_audit``), beside
    patent_inventors the refused links with a reason (``_rejects``).
    """
    spark = clean.extracts.spark
    path = f"{folder}/{name}"
    written = write_table(clean.table(name), path, name, mode="errorifexists")
    if name == "patents":
        read = extract_line_counts(clean.extracts, ("patent_grants", "patent_abstracts", "patent_applications"))
        stages = read.select(F.concat(F.lit("read:"), "extract").alias("stage"), F.col("rows").alias("row_count"))
        wrote = spark.createDataFrame([("written:patents", written)], stages.schema)
        stages.unionByName(wrote).write.parquet(f"{folder}/_audit/stage_row_counts")
    if name == "patent_inventors":
        link_key_rejects(clean).write.parquet(f"{folder}/_rejects/patent_inventors")
    return StoredTables(spark, folder).table(name)


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, audit: bool = True,
                   clean: CleanTables | None = None, parallel_writes: int = 3) -> LoadReport:
    """Load the six warehouse tables from the extracts in ``source_dir``.

    Parents load first.  The entity and link tables take their kept patents
    from the stored ``patents`` table, so they never recompute the grant
    decisions and always agree with the stored parent.  A link table whose
    parent was loaded by an earlier run is additionally checked against that
    parent; links without one are refused as ``missing_parent``.  ``clean``
    may pass already-built clean tables of the same drop.

    Tables that do not depend on each other are written as concurrent Spark
    jobs (up to ``parallel_writes``): the entity tables and classifications
    after patents, then the two link tables after their parents.
    """
    extracts = clean.extracts if clean is not None else Extracts(spark, source_dir)
    stored = StoredTables(spark, warehouse_dir)
    report = LoadReport()
    skipped: set[str] = set()

    def load(name: str, df: DataFrame) -> int:
        path = stored.path(name)
        if holds_rows(spark, path, WAREHOUSE[name]):
            skipped.add(name)
            return stored.table(name).count()
        return write_table(df, path, name)

    def wave(jobs: dict[str, DataFrame]) -> None:
        tasks = {name: (lambda n=name, d=df: load(n, d)) for name, df in jobs.items()}
        report.tables.update(run_all(spark, tasks, parallel_writes))

    base = clean if clean is not None else CleanTables(extracts)
    wave({"patents": base.patents})
    # Entities, links and refusals all start from the mentions on kept patents, so those are filtered once.
    filtered = CleanTables(extracts, kept_patent_ids=stored.patents.select("patent_id"))
    mentions = {"inventor_mentions": filtered.inventor_mention_lines, "assignee_mentions": filtered.counted_assignee_mentions}
    folder = f"{stored.warehouse_dir}/_kept"
    missing = [name for name in mentions if not write_finished(spark, f"{folder}/{name}")]
    run_all(spark, {name: (lambda n=name: write_table(mentions[n], f"{folder}/{n}", f"kept-{n}")) for name in missing}, parallel_writes)
    mentions = {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in mentions.items()}
    clean = CleanTables(extracts, kept_patent_ids=stored.patents.select("patent_id"), kept_mentions=mentions)
    rejects: list[DataFrame] = [link_key_rejects(clean).select(
        F.lit("patent_inventors").alias("table_name"), "patent_id", F.col("inventor_id").alias("entity_id"),
        F.col("inventor_sequence").alias("detail"), "reason")]
    rejects.append(repeated_company_links(clean).select(
        F.lit("patent_companies").alias("table_name"), "patent_id", F.col("company_id").alias("entity_id"),
        F.col("assignee_sequence").alias("detail"), F.lit("duplicate_key").alias("reason")))
    rejects.append(base.untitled_patent_ids.select(
        F.lit("patents").alias("table_name"), "patent_id", F.lit(None).cast("string").alias("entity_id"),
        F.lit(None).cast("string").alias("detail"), F.lit("missing_title").alias("reason")))
    wave({"inventors": clean.inventors, "companies": clean.companies,
          "patent_classifications": clean.patent_classifications})
    links: dict[str, DataFrame] = {}
    for child, (parent, key) in CHILD_PARENTS.items():
        table = clean.table(child)
        if parent in skipped:
            parent_keys = stored.table(parent).select(key)
            rejects.append(table.join(parent_keys, key, "left_anti").select(
                F.lit(child).alias("table_name"), "patent_id", F.col(key).alias("entity_id"),
                F.lit(None).cast("string").alias("detail"), F.lit("missing_parent").alias("reason")))
            table = table.join(parent_keys, key, "left_semi")
        links[child] = table
    wave(links)
    report.skipped = [name for name in TABLE_ORDER if name in skipped]
    rejects.append(clean.ungrouped_patent_ids.select(
        F.lit("patent_classifications").alias("table_name"), "patent_id", F.lit(None).cast("string").alias(
            "entity_id"), F.lit(None).cast("string").alias("detail"), F.lit("null_key").alias("reason")))

    quarantine = f"{stored.warehouse_dir}/_rejects"
    tails: dict[str, object] = {}
    if not write_finished(spark, f"{quarantine}/refused_rows"):
        tails["refused_rows"] = lambda: write_table(
            reduce(DataFrame.unionByName, rejects), f"{quarantine}/refused_rows", "refused_rows")
    if not write_finished(spark, f"{quarantine}/grant_type_violations"):
        tails["violations"] = lambda: write_table(
            grant_type_violations(extracts), f"{quarantine}/grant_type_violations", "violations")
    if not write_finished(spark, f"{quarantine}/warehouse_type_violations"):
        tails["other_violations"] = lambda: write_table(
            warehouse_type_violations(extracts), f"{quarantine}/warehouse_type_violations", "other_violations")
    if audit:
        def write_audit() -> int:
            reads = [(f"read:{r['extract']}", int(r["rows"])) for r in extract_line_counts(extracts).collect()]
            order = {n: i for i, n in enumerate(EXTRACT_NAMES)}
            reads.sort(key=lambda s: order[s[0].split(":", 1)[1]])
            report.stages = reads + [(f"written:{n}", report.tables[n]) for n in TABLE_ORDER]
            return write_table(report.stage_counts(spark), f"{stored.warehouse_dir}/_audit/stage_row_counts", "audit")
        tails["audit"] = write_audit
        counted = [df.agg(F.lit(f"kept:{name}").alias("stage"), F.count("*").alias("row_count")) for name, df in mentions.items()]
        tails["kept"] = lambda: write_table(reduce(DataFrame.unionByName, counted, kept_line_counts(base)),
                                            f"{stored.warehouse_dir}/_audit/kept_row_counts", "kept")
    run_all(spark, tails, parallel_writes)
    return report


def table_layout(spark: SparkSession, source_dir: str, layout_dir: str) -> DataFrame:
    """Store patents partitioned by year (clustered by type) and classifications by CPC section.

    Rows are rebalanced by folder, which keeps the files few and splits a large
    year over several tasks, and sorted within each task.  The
    returned DataFrame reads the stored patents back, so a filter on ``year``
    prunes to that year's folder.
    """
    clean = CleanTables(Extracts(spark, source_dir))
    patents_dir = f"{layout_dir.rstrip('/')}/patents"
    classes_dir = f"{layout_dir.rstrip('/')}/patent_classifications"
    (clean.patents.hint("rebalance", "year").sortWithinPartitions("year", "patent_type")
     .write.mode("errorifexists").partitionBy("year").parquet(patents_dir))
    (clean.patent_classifications.hint("rebalance", "cpc_section").sortWithinPartitions("cpc_section")
     .write.mode("errorifexists").partitionBy("cpc_section").parquet(classes_dir))
    return read_laid_out(spark, patents_dir, "patents")


def read_laid_out(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A partitioned table read back with its declared column order and types."""
    schema = WAREHOUSE[name]
    return spark.read.schema(schema).parquet(folder).select(*[f.name for f in schema.fields])


# The dashboard's six query results, stored once for repeated reads.
SUMMARY_RESULTS = {
    "top_inventors": q.top_inventors,
    "top_companies": q.top_companies,
    "top_countries": q.top_countries,
    "yearly_trends": q.yearly_trends,
    "sector_ranking": q.sector_ranking,
    "ranked_inventors": q.ranked_inventors,
}


def materialize_results(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Load the warehouse, then store the six summary results computed from it.

    Returns one row per result with the rows stored.  Read a result back with
    :func:`read_result`.
    """
    out_dir = out_dir.rstrip("/")
    load_warehouse(spark, source_dir, f"{out_dir}/warehouse", audit=False)
    tables = StoredTables(spark, f"{out_dir}/warehouse")
    written = run_all(spark, {
        name: (lambda n=name, f=fn: write_table(f(tables), f"{out_dir}/results/{n}", n, mode="errorifexists"))
        for name, fn in SUMMARY_RESULTS.items()
    })
    return spark.createDataFrame(list(written.items()), "result string, row_count bigint")


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/results/{name}")


def export_clean_csv(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Overwrite one headed CSV folder per clean table; rows written per table.

    The kept patent ids are checkpointed once into the shared checkpoint
    folder, so the five tables that depend on them do not each re-derive them.
    """
    extracts = Extracts(spark, source_dir)
    base = CleanTables(extracts)
    kept = base.kept_patent_ids.checkpoint()
    clean = CleanTables(extracts, kept_patent_ids=kept)
    written = run_all(spark, {
        name: (lambda n=name: write_csv(base.patents if n == "patents" else clean.table(n),
                                        f"{out_dir.rstrip('/')}/{n}", n))
        for name in TABLE_ORDER
    })
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


def register_tables(spark: SparkSession, warehouse_dir: str, database: str = "patents_warehouse") -> list[str]:
    """Make the stored tables queryable by name as catalog tables over their folders.

    Tables already registered are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse_dir.rstrip('/')}/_catalogue'")
    names = []
    for name, schema in WAREHOUSE.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{warehouse_dir.rstrip('/')}/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
                  f"LOCATION '{location}'")
        names.append(f"{database}.{name}")
    return names
