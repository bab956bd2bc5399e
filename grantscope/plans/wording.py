"""What patents and companies are called: words over time, and spellings of one name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.plans.cleaning import CleanTables
from grantscope.plans.tables import Tables
from grantscope.session import ship_code_to_workers

WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def topic_term_trends(t: Tables) -> DataFrame:
    """Patents per year whose title or abstract has a word, for every word, and their share of the year.

    A word is a run of letters, combining marks and digits, in lower case.
    """
    words = lambda c: F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD)), F.lower)
    terms = t.patents.select("year", F.explode(F.array_union(words("title"), words("abstract"))).alias("term"))
    counts = terms.groupBy("term", "year").agg(F.count(F.lit(1)).alias("patent_count"))
    totals = t.patent_years.groupBy("year").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, "year").select(
        "term", "year", "patent_count", (100 * F.col("patent_count") / F.col("_total")).alias("share_pct"))


def folded(name: str) -> str:
    """``name`` without case, accents and trailing spaces: equal results mean equal names."""
    letters = (c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).casefold().rstrip(" ")


def name_key(name: Column | str) -> Column:
    """:func:`folded` as a column; Spark has no compatibility decomposition of its own."""
    ship_code_to_workers()

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map({n: folded(n) for n in names.unique()})

    return key(name)


def company_name_groups(t: CleanTables) -> DataFrame:
    """Patents, companies and spellings per company name, ignoring case, accents and trailing spaces.

    Every counted mention takes part under its own text.  A name is shown in
    the spelling found on most patents (ties to the smaller text).
    """
    named = (t.counted_assignee_mentions.select("patent_id", "company_id", "name").distinct()
             .withColumn("key", name_key("name")))
    spellings = named.groupBy("key", "name").agg(F.count_distinct("patent_id").alias("patents"))
    shown = spellings.groupBy("key").agg(F.min(F.struct(-F.col("patents"), F.col("name")))["name"].alias("name"),
                                         F.count(F.lit(1)).alias("spelling_count"))
    patents = named.groupBy("key").agg(F.count_distinct("patent_id").alias("patent_count"))
    companies = named.groupBy("key").agg(F.count_distinct("company_id").alias("company_count"))
    return shown.join(companies, "key").join(patents, "key").select(
        "name", "spelling_count", "company_count", "patent_count")
