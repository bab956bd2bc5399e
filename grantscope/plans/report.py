"""The nested summary report and the CSV and JSON report files.

Every list in the report is bounded by construction (a top-10, the sector
taxonomy, one entry per year, five forecast years), so gathering each into
one array is safe.  Arrays are built with ``collect_list`` of structs whose
first field is the ordering key and then sorted, because ``collect_list``
itself promises no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.operators.ranking import with_position
from grantscope.operators.trend import fit_trends, forecast
from grantscope.plans import queries as q
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.concurrent import run_all
from grantscope.sources.text_files import read_json, write_single_csv, write_single_json
from grantscope.plans.tables import EntityLookup, Tables

REPORT_TITLE = "Patent Grant Summary"
REPORT_PERIOD = "2000-2025"
ANALYTICS_TYPES = ["descriptive", "diagnostic", "predictive"]
TOP_LIST_SIZE = 10

SUMMARY_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("total_patents", T.LongType()),
    T.StructField("total_inventors", T.LongType()),
    T.StructField("total_companies", T.LongType()),
    T.StructField("analytics_types", T.ArrayType(T.StringType())),
    T.StructField("top_inventors", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("patents", T.LongType())]))),
    T.StructField("top_companies", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("patents", T.LongType())]))),
    T.StructField("top_countries", T.ArrayType(T.StructType([
        T.StructField("country", T.StringType()), T.StructField("patents", T.LongType()),
        T.StructField("share_pct", T.DoubleType())]))),
    T.StructField("technology_sectors", T.ArrayType(T.StructType([
        T.StructField("sector", T.StringType()), T.StructField("patents", T.LongType()),
        T.StructField("rank", T.LongType())]))),
    T.StructField("yearly_trends", T.ArrayType(T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("patents", T.LongType())]))),
    T.StructField("ml_forecast", T.StructType([
        T.StructField("linear_r2", T.DoubleType()), T.StructField("polynomial_r2", T.DoubleType()),
        T.StructField("predictions", T.ArrayType(T.StructType([
            T.StructField("year", T.IntegerType()), T.StructField("linear", T.LongType()),
            T.StructField("polynomial", T.LongType())])))])),
])


def _ranked_list(df: DataFrame, key: str, name_col: str, alias: str) -> DataFrame:
    """Top entries as ``[{rank, name, country, patents}]`` in ranking order."""
    numbered = with_position(df, "patent_count", [key], "rank")
    entry = F.struct(
        F.col("rank").cast("int").alias("rank"), F.col(name_col).alias("name"), F.col("country"),
        F.col("patent_count").alias("patents"),
    )
    return numbered.agg(F.sort_array(F.collect_list(entry)).alias(alias))


def _ordered(df: DataFrame, order: list[str], fields: dict[str, F.Column], alias: str) -> DataFrame:
    """Rows of a bounded result as an array of ``fields`` sorted by ``order``."""
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)],
                     *[v.alias(k) for k, v in fields.items()])
    gathered = F.sort_array(F.collect_list(keyed))
    return df.agg(F.transform(gathered, lambda x: F.struct(*[x[k].alias(k) for k in fields])).alias(alias))


class _ReportInputs(EntityLookup):
    """The few narrow tables the report reads, checkpointed once.

    The report has about ten branches over the same inputs; derived from raw
    extracts, each branch would redo the cleaning.  Checkpointing the narrow
    projections it needs into the shared checkpoint folder cuts that lineage,
    so the cleaning runs once and the branches scan the saved copies.
    """

    def __init__(self, t: Tables):
        self.patent_years = t.patent_years.checkpoint()
        self.kept_patent_ids = self.patent_years.select("patent_id")
        self.inventors = t.inventors.select("inventor_id", "full_name", "country").checkpoint()
        self.companies = t.companies.select("company_id", "name", "country").checkpoint()
        self.patent_inventors = t.patent_inventors.select("patent_id", "inventor_id").checkpoint()
        self.patent_companies = t.patent_companies.select("patent_id", "company_id").checkpoint()
        self.patent_classifications = t.patent_classifications.select("patent_id", "wipo_sector").checkpoint()


def report_inputs(t: Tables) -> Tables:
    """The tables the report jobs read: stored ones as they are, others' narrow inputs saved once."""
    return _ReportInputs(t) if isinstance(t, CleanTables) else t


def summary_report(t: Tables) -> DataFrame:
    """One row: totals, three top-10 lists, sectors, the yearly series and the forecast.

    The inputs are saved once before the branches read them (see :func:`report_inputs`).
    """
    t = report_inputs(t)
    trends = q.yearly_trends(t)
    totals = (
        trends.agg(F.coalesce(F.sum("patent_count"), F.lit(0)).cast("long").alias("total_patents"))
        .crossJoin(t.inventors.agg(F.count(F.lit(1)).alias("total_inventors")))
        .crossJoin(t.companies.agg(F.count(F.lit(1)).alias("total_companies")))
    )
    inventors = _ranked_list(q.top_inventors(t, TOP_LIST_SIZE), "inventor_id", "full_name", "top_inventors")
    companies = _ranked_list(q.top_companies(t, TOP_LIST_SIZE), "company_id", "name", "top_companies")
    countries = with_position(q.top_countries(t, TOP_LIST_SIZE), "patent_count", ["country"], "_pos")
    countries = _ordered(countries, ["_pos"], {
        "country": F.col("country"), "patents": F.col("patent_count"), "share_pct": F.col("share_pct"),
    }, "top_countries")
    sectors = _ordered(q.sector_ranking(t), ["sector_rank", "wipo_sector"], {
        "sector": F.col("wipo_sector"), "patents": F.col("patent_count"), "rank": F.col("sector_rank"),
    }, "technology_sectors")
    yearly = _ordered(trends, ["year"], {"year": F.col("year"), "patents": F.col("patent_count")}, "yearly_trends")
    fits = fit_trends(trends)
    predictions = _ordered(forecast(fits), ["year"], {
        "year": F.col("year"), "linear": F.col("linear"), "polynomial": F.col("polynomial"),
    }, "predictions")
    model = fits.select(
        F.bround("linear_r2", 4).alias("linear_r2"), F.bround("polynomial_r2", 4).alias("polynomial_r2")
    ).crossJoin(predictions).select(
        F.struct("linear_r2", "polynomial_r2", "predictions").alias("ml_forecast")
    )
    head = totals.select(
        F.lit(REPORT_TITLE).alias("title"), F.lit(REPORT_PERIOD).alias("period"), "total_patents",
        "total_inventors", "total_companies",
        F.array(*[F.lit(a) for a in ANALYTICS_TYPES]).alias("analytics_types"),
    )
    report = (head.crossJoin(inventors).crossJoin(companies).crossJoin(countries).crossJoin(sectors)
              .crossJoin(yearly).crossJoin(model))
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields])


# Report files and the result each holds, in the order they are written.
REPORT_FILES = {
    "top_inventors.csv": q.top_inventors,
    "top_companies.csv": q.top_companies,
    "country_trends.csv": q.top_countries,
    "patent_trends.csv": q.yearly_trends,
    "tech_sectors.csv": q.sector_ranking,
}


def export_report_csvs(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write the five ranking and trend results as single ordered CSV files."""
    t = report_inputs(t)
    out_dir = out_dir.rstrip("/")
    written = run_all(spark, {
        name: (lambda n=name, f=fn: write_single_csv(f(t), f"{out_dir}/{n}", f"{out_dir}/_staging_{n}"))
        for name, fn in REPORT_FILES.items()
    })
    return spark.createDataFrame(list(written.items()), "file_name string, row_count bigint")


def export_report_json(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write the summary report as ``report.json`` and return it parsed back."""
    target = f"{out_dir.rstrip('/')}/report.json"
    write_single_json(summary_report(t), target, f"{out_dir.rstrip('/')}/_staging_report")
    return read_json(spark, target, SUMMARY_SCHEMA)
