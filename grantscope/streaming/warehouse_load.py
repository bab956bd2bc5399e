"""Applying newly arrived lines of all eight extracts to the six warehouse tables.

Lines of each extract arrive in ``line_no`` order, in micro-batches of any
size.  Each table is append-only: a key is written once, when its row can no
longer change, and links are written only after both their parents.

When is a row final?

* A patent is decided by its first grant line dated 2000-2025 (kept when it
  has a title).  Its row also needs its first abstract and first application
  line, so it waits until each has arrived or that extract is complete.
* An inventor's row comes from its first mention on a kept patent.  A mention
  on a patent that is not yet decided could still become that first mention,
  so the inventor waits until no earlier mention sits on an undecided patent,
  and until the mention's location has arrived (or has none).
* Companies follow the same rule over named assignee mentions.
* A link (patent and inventor, or patent and company) is fixed by its first
  mention, which is the first to arrive; it is written once its patent is kept
  and both parent rows exist.
* A classification row needs its patent written, the patent's first
  inventional CPC line, and its first WIPO line (or the WIPO extract complete);
  a missing CPC group refuses the patent instead.

Everything pending when the input is declared complete is resolved by
:func:`finish_warehouse_load`: undecided patents count as not kept and
first lines that never arrived count as absent.

Storage under ``state_dir``: ``tables/<name>/batch_id=N`` (the warehouse,
append-only), ``logs/<name>/batch_id=N`` (what arrived: first lines per key and
mentions, append-only), ``open/<name>/batch_id=N`` (what still waits, one
version per batch), ``steps/<name>/batch_id=N`` (results used several times
within a batch) and ``rejects/<name>/batch_id=N``.  A batch's outputs are written
with overwrite under its own id and a commit marker is written last, so a
replayed batch rewrites the same folders and a stopped load resumes cleanly.

A batch works on its own lines and on the rows that wait.  Of everything that
was settled earlier it reads ids alone, so texts are not moved again.  Arriving
lines and results used several times are stored and read back rather than
cached: a cached result keeps all its shuffle partitions, however small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from grantscope.functions import (
    full_name,
    nullify_missing,
    parse_integer_text,
    parse_integral_number,
    parse_iso_date,
    parse_number,
    strip_blanks,
)
from grantscope.plans.cleaning import (
    in_year_window,
    named_assignee_mentions,
    typed_grant_lines,
    typed_inventor_mentions,
)
from grantscope.schemas import EXTRACT_NAMES, WAREHOUSE, extract_schema
from grantscope.sources.storage import child_names, exists, write_finished
from grantscope.streaming.jobs import start_with_state_partitions

TABLES = tuple(WAREHOUSE)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


class _Store:
    """Batch-keyed folders for one load, as seen by one step."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.done = self._committed()

    def path(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    def write(self, kind: str, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(kind, name)}/batch_id={batch_id}")

    def _committed(self) -> list[int]:
        """Batches whose commit marker folder finished writing."""
        marker_dir = f"{self.root}/commits"
        done = []
        for name in child_names(self.spark, marker_dir):
            if name.startswith("batch_id=") and write_finished(self.spark, f"{marker_dir}/{name}"):
                done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "marker int").write.mode("overwrite").parquet(
            f"{self.root}/commits/batch_id={batch_id}")

    def read_upto(self, kind: str, name: str, batch_id: int, schema, inclusive: bool = False) -> DataFrame:
        """Union of a log's batches before (or through) ``batch_id``, committed ones only."""
        done = [b for b in self.done if b < batch_id]
        if inclusive:
            done.append(batch_id)
        path = self.path(kind, name)
        if not done or not exists(self.spark, path):
            return _empty(self.spark, schema)
        with_batch = StructType([*schema.fields, StructField("batch_id", IntegerType())])
        df = self.spark.read.schema(with_batch).parquet(path).where(F.col("batch_id").isin(done))
        return df.select(*schema.names)

    def read_batch(self, kind: str, name: str, batch_id: int, schema) -> DataFrame:
        """What this batch has written."""
        return self.spark.read.schema(schema).parquet(f"{self.path(kind, name)}/batch_id={batch_id}")

    def read_waiting(self, name: str, batch_id: int, schema) -> DataFrame:
        """Rows of a log that are still open: those left by earlier batches and this batch's own."""
        return self.read_version(name, batch_id, schema).unionByName(self.read_batch("logs", name, batch_id, schema))

    def read_version(self, name: str, batch_id: int, schema) -> DataFrame:
        """The latest committed version, before ``batch_id``, of an open set."""
        done = [b for b in self.done if b < batch_id]
        if not done:
            return _empty(self.spark, schema)
        path = f"{self.path('open', name)}/batch_id={max(done)}"
        if not exists(self.spark, path):
            return _empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------------ line parsing
def _first(df: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c != "line_no"]
    packed = F.min(F.struct("line_no", *others)).alias("_f")
    return df.groupBy(*keys).agg(packed).select(*keys, "_f.*")


LOG_SCHEMAS = {
    "decisions": "patent_id string, line_no bigint, title string, grant_date date, patent_type string, "
                 "num_claims int, withdrawn tinyint, year int",
    "abstracts": "patent_id string, line_no bigint, abstract string",
    "applications": "patent_id string, line_no bigint, filing_date date",
    "locations": "location_id string, line_no bigint, city string, state string, country string, "
                 "latitude float, longitude float",
    "cpc": "patent_id string, line_no bigint, cpc_section string, cpc_class string, cpc_subclass string, "
           "cpc_group string, cpc_type string",
    "wipo": "patent_id string, line_no bigint, wipo_field_id double, wipo_sector string, wipo_field string",
}
INV_MENTION = ("patent_id string, line_no bigint, inventor_id string, inventor_sequence string, "
               "first_name string, last_name string, location_id string")
ASG_MENTION = ("patent_id string, line_no bigint, company_id string, assignee_sequence string, name string, "
               "assignee_type string, location_id string")
MENTION_SCHEMAS = {"inventor_mentions": INV_MENTION, "assignee_mentions": ASG_MENTION}
LINK_SCHEMAS = {
    "inventor_links": "patent_id string, inventor_id string, line_no bigint, inventor_sequence string",
    "company_links": "patent_id string, company_id string, line_no bigint, assignee_sequence string",
}


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _new_first_lines(lines: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """First line per key among this batch's lines, for each keyed log."""
    out = {}
    out["decisions"] = _first(in_year_window(typed_grant_lines(lines["patent_grants"])), ["patent_id"])
    out["abstracts"] = _first(lines["patent_abstracts"].select(
        "line_no", nullify_missing("patent_id").alias("patent_id"),
        nullify_missing("patent_abstract").alias("abstract")).where(F.col("patent_id").isNotNull()), ["patent_id"])
    out["applications"] = _first(lines["patent_applications"].select(
        "line_no", nullify_missing("patent_id").alias("patent_id"),
        parse_iso_date(nullify_missing("filing_date")).alias("filing_date")).where(F.col("patent_id").isNotNull()),
        ["patent_id"])
    out["locations"] = _first(lines["locations"].select(
        "line_no", nullify_missing("location_id").alias("location_id"),
        nullify_missing("disambig_city").alias("city"), nullify_missing("disambig_state").alias("state"),
        nullify_missing("disambig_country").alias("country"),
        parse_number(nullify_missing("latitude")).cast("float").alias("latitude"),
        parse_number(nullify_missing("longitude")).cast("float").alias("longitude"),
    ).where(F.col("location_id").isNotNull()), ["location_id"])
    out["cpc"] = _first(lines["cpc_entries"].where(F.col("cpc_type") == "inventional").select(
        "line_no", strip_blanks("patent_id").alias("patent_id"),
        nullify_missing("cpc_section").alias("cpc_section"), nullify_missing("cpc_class").alias("cpc_class"),
        nullify_missing("cpc_subclass").alias("cpc_subclass"), nullify_missing("cpc_group").alias("cpc_group"),
        "cpc_type"), ["patent_id"])
    out["wipo"] = _first(lines["wipo_entries"].select(
        "line_no", strip_blanks("patent_id").alias("patent_id"),
        parse_number(nullify_missing("wipo_field_id")).alias("wipo_field_id"),
        nullify_missing("wipo_sector_title").alias("wipo_sector"),
        nullify_missing("wipo_field_title").alias("wipo_field")), ["patent_id"])
    return out


def _key_of(name: str) -> str:
    return "location_id" if name == "locations" else "patent_id"


# ------------------------------------------------------------------ one step
def advance(spark: SparkSession, state_dir: str, batch_id: int, lines: dict[str, DataFrame],
            complete: bool = False) -> None:
    """Apply one batch of new lines (possibly none) and write every final row."""
    store = _Store(spark, state_dir)
    _store_arrivals(store, batch_id, lines)
    written = {t: store.read_upto("tables", t, batch_id, WAREHOUSE[t]) for t in TABLES}
    decisions = store.read_upto("logs", "decisions", batch_id, _schema(LOG_SCHEMAS["decisions"]), inclusive=True)
    decided = decisions.select("patent_id", F.col("title").isNotNull().alias("_kept"))
    dropped = decided.where(~F.col("_kept")).select("patent_id")

    def waiting(name: str) -> DataFrame:
        return store.read_waiting(name, batch_id, _schema(LOG_SCHEMAS[name]))

    def added(table: str, key: str) -> DataFrame:
        """Ids of the rows that this batch has written to a table."""
        return store.read_batch("tables", table, batch_id, WAREHOUSE[table]).select(key)

    def hold(name: str, df: DataFrame) -> DataFrame:
        """Store a result that feeds several writes of this step."""
        store.write("steps", name, df, batch_id)
        return store.read_batch("steps", name, batch_id, df.schema)

    def keep_open(names: tuple[str, ...], settled: DataFrame) -> None:
        for name in names:
            store.write("open", name, waiting(name).join(settled, "patent_id", "left_anti"), batch_id)

    # Patents: kept, first abstract and application settled.
    settled_lines = "left" if complete else "inner"
    new_patents = (
        waiting("decisions").where(F.col("title").isNotNull())
        .join(waiting("abstracts").drop("line_no"), "patent_id", settled_lines)
        .join(waiting("applications").drop("line_no"), "patent_id", settled_lines)
        .select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE["patents"].fields])
    )
    store.write("tables", "patents", new_patents, batch_id)
    keep_open(("decisions", "abstracts", "applications"), added("patents", "patent_id").unionByName(dropped))
    patents_now = written["patents"].select("patent_id").unionByName(added("patents", "patent_id"))
    # Undecided and waiting patents are in neither part.
    fates = patents_now.withColumn("_written", F.lit(True)).unionByName(dropped.withColumn("_written", F.lit(False)))

    # Entities and links, inventors then companies.
    locations = store.read_upto("logs", "locations", batch_id, _schema(LOG_SCHEMAS["locations"]), inclusive=True)
    entity_specs = [
        ("inventors", "patent_inventors", "inventor_mentions", "inventor_links", "inventor_id", "inventor_sequence",
         _inventor_row),
        ("companies", "patent_companies", "assignee_mentions", "company_links", "company_id", "assignee_sequence",
         _company_row),
    ]
    rejects: list[DataFrame] = []
    for table, link_table, mention_name, link_name, key, seq, to_row in entity_specs:
        schema = _schema(MENTION_SCHEMAS[mention_name])
        # Mentions of entities without a row, on patents that are kept or may yet be.
        mentions = hold(
            mention_name,
            store.read_waiting(mention_name, batch_id, schema)
            .join(written[table].select(key), key, "left_anti")
            .join(decided, "patent_id", "left")
            .where(F.coalesce("_kept", F.lit(not complete))))
        per_key = mentions.groupBy(key).agg(
            F.min(F.when(F.col("_kept"), F.struct("line_no", *[n for n in schema.names
                                                                  if n not in (key, "line_no")]))).alias("_k"),
            F.min(F.when(F.col("_kept").isNull(), F.col("line_no"))).alias("_u"),
        )
        ready = per_key.where(F.col("_k").isNotNull() & (F.col("_u").isNull() | (F.col("_k.line_no") < F.col("_u"))))
        located = ready.select(key, "_k.*").join(
            locations.drop("line_no").withColumn("_located", F.lit(True)), "location_id", "left")
        if not complete:
            located = located.where(F.col("location_id").isNull() | F.col("_located"))
        store.write("tables", table, to_row(located), batch_id)
        store.write("open", mention_name, mentions.join(added(table, key), key, "left_anti").select(*schema.names),
                    batch_id)
        entities_now = written[table].select(key).unionByName(added(table, key))

        # Links: first mention per pair; written once patent kept and both parents exist.
        pair = ["patent_id", key]
        open_pairs = store.read_version(link_name, batch_id, _schema(LINK_SCHEMAS[link_name]))
        known = open_pairs.select(*pair).unionByName(written[link_table].select(*pair))
        listed = hold(f"{link_table}_listed", _listings(
            store.read_batch("logs", mention_name, batch_id, schema), known, pair, seq))
        rejects.append(listed.where("_again").select(
            F.lit(link_table).alias("table_name"), "patent_id", F.col(key).alias("entity_id"),
            F.col(seq).alias("detail"), F.lit("duplicate_key").alias("reason")))
        candidates = hold(
            link_name,
            open_pairs.unionByName(listed.where("NOT _again").select(*open_pairs.columns))
            .join(fates, "patent_id", "left").where(F.coalesce("_written", F.lit(not complete)))
            .join(entities_now.withColumn("_exists", F.lit(True)), key, "left")
            .withColumn("_ready", F.coalesce(F.col("_written") & F.col("_exists"), F.lit(False))))
        store.write("tables", link_table, candidates.where("_ready").select(
            *pair, parse_integer_text(seq).alias(seq)), batch_id)
        store.write("open", link_name, candidates.where("NOT _ready").select(*open_pairs.columns), batch_id)

    # Classifications: written patent, first inventional CPC line, first WIPO line settled.
    with_patent = waiting("cpc").drop("line_no").join(patents_now, "patent_id", "left_semi")
    store.write("rejects", "classifications", with_patent.where(F.col("cpc_group").isNull()).select("patent_id"),
                batch_id)
    refused = store.read_batch("rejects", "classifications", batch_id, _schema("patent_id string"))
    rejects.append(refused.select(F.lit("patent_classifications").alias("table_name"), "patent_id",
                                  F.lit(None).cast("string").alias("entity_id"),
                                  F.lit(None).cast("string").alias("detail"), F.lit("null_key").alias("reason")))
    classes = with_patent.where(F.col("cpc_group").isNotNull()).join(
        waiting("wipo").drop("line_no"), "patent_id", settled_lines).select(
        *[F.col(f.name).cast(f.dataType) for f in WAREHOUSE["patent_classifications"].fields])
    store.write("tables", "patent_classifications", classes, batch_id)
    refused_now = store.read_upto("rejects", "classifications", batch_id, _schema("patent_id string"), inclusive=True)
    keep_open(("cpc", "wipo"), added("patent_classifications", "patent_id").unionByName(refused_now)
              .unionByName(dropped))

    store.write("rejects", "rows", reduce(DataFrame.unionByName, rejects), batch_id)
    store.commit(batch_id)


def _store_arrivals(store: _Store, batch_id: int, lines: dict[str, DataFrame]) -> None:
    """Log the first lines of keys that no earlier batch brought, and all mentions."""
    for name, fresh in _new_first_lines(lines).items():
        schema, key = _schema(LOG_SCHEMAS[name]), _key_of(name)
        before = store.read_upto("logs", name, batch_id, schema)
        store.write("logs", name, fresh.join(before.select(key), key, "left_anti").select(*schema.names), batch_id)
    store.write("logs", "inventor_mentions", _inventor_mentions(lines["inventor_mentions"]), batch_id)
    store.write("logs", "assignee_mentions", _assignee_mentions(lines["assignee_mentions"]), batch_id)


def _inventor_mentions(lines: DataFrame) -> DataFrame:
    return typed_inventor_mentions(lines).where(F.col("inventor_id").isNotNull() & F.col("patent_id").isNotNull()).select(
        *_schema(INV_MENTION).names)


def _assignee_mentions(lines: DataFrame) -> DataFrame:
    return named_assignee_mentions(lines).where(F.col("patent_id").isNotNull()).select(*_schema(ASG_MENTION).names)


def _inventor_row(located: DataFrame) -> DataFrame:
    rows = located.withColumn("full_name", full_name("first_name", "last_name"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE["inventors"].fields])


def _company_row(located: DataFrame) -> DataFrame:
    rows = located.withColumn("assignee_type", parse_integral_number("assignee_type"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE["companies"].fields])


def _listings(mentions: DataFrame, known: DataFrame, pair: list[str], seq: str) -> DataFrame:
    """This batch's mentions; ``_again`` marks pairs listed earlier, in this batch or before it."""
    in_order = Window.partitionBy(*pair).orderBy("line_no", seq)
    tagged = mentions.select(*pair, "line_no", seq).join(known.withColumn("_known", F.lit(True)), pair, "left")
    return tagged.withColumn("_again", F.col("_known").isNotNull() | (F.row_number().over(in_order) > 1)).drop("_known")


# ------------------------------------------------------------------ running it
def _tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """Lines of all extracts with their text columns as one array, so that no line carries the others' columns."""
    frames = [df.select("line_no", F.lit(name).alias("_extract"), F.array(*_text_columns(name)).alias("_texts"))
              for name, df in streams.items()]
    return reduce(DataFrame.unionByName, frames)


def _text_columns(name: str) -> list[str]:
    return [n for n in extract_schema(name).names if n != "line_no"]


def _split(batch: DataFrame) -> dict[str, DataFrame]:
    return {
        name: batch.where(F.col("_extract") == name).select(
            "line_no", *[F.col("_texts")[i].alias(c) for i, c in enumerate(_text_columns(name))])
        for name in EXTRACT_NAMES
    }


def start_warehouse_load(spark: SparkSession, streams: dict[str, DataFrame], state_dir: str,
                         available_now: bool = True, batch_partitions: int | None = None) -> StreamingQuery:
    """Run :func:`advance` for every micro-batch of the eight extract streams."""
    adaptive = "spark.sql.adaptive.enabled"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The stream's session turns adaptive execution off; arriving lines are grouped by it.
        conf = batch.sparkSession.conf
        before = conf.get(adaptive)
        cached = batch.persist()
        conf.set(adaptive, spark.conf.get(adaptive))
        try:
            advance(spark, state_dir, batch_id, _split(cached))
        finally:
            conf.set(adaptive, before)
            cached.unpersist()

    writer = (_tagged_union(streams).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return start_with_state_partitions(writer, spark, batch_partitions)


def finish_warehouse_load(spark: SparkSession, state_dir: str) -> None:
    """Declare the input complete and write every row still pending."""
    store = _Store(spark, state_dir)
    done = store.done
    final_id = (max(done) + 1) if done else 0
    empty = {name: _empty(spark, extract_schema(name)) for name in EXTRACT_NAMES}
    advance(spark, state_dir, final_id, empty, complete=True)


def read_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    store = _Store(spark, state_dir)
    return store.read_upto("tables", name, 1 << 30, WAREHOUSE[name])


def table_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = [(t, read_table(spark, state_dir, t).count()) for t in TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
