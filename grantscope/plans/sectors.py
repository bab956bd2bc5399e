"""Technology sectors for patents that have none yet, learnt from those that do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.tables import Tables

# From the whole system to a single group of technologies; a patent is judged by the
# narrowest of its codes that classified patents share.
CODES = ("cpc_section", "cpc_class", "cpc_subclass", "cpc_group")
LEARN_UNTIL = 2024


def _codes(patents: DataFrame, *columns: str) -> DataFrame:
    """One row for each code of a patent, ``depth`` 0 standing for all patents."""
    levels = [F.struct(F.lit(0).alias("depth"), F.lit("").alias("code"))]
    levels += [F.struct(F.lit(depth).alias("depth"), F.col(name).alias("code")) for depth, name in enumerate(CODES, start=1)]
    return patents.select(*columns, F.inline(F.array(*levels))).where("code IS NOT NULL")


def sector_of_codes(classified: DataFrame) -> DataFrame:
    """The most common ``wipo_sector`` of every code; of equally common ones the first by name."""
    counts = _codes(classified, "wipo_sector").groupBy("depth", "code", "wipo_sector").agg(F.count("*").alias("patents"))
    return counts.groupBy("depth", "code").agg(F.min_by("wipo_sector", F.struct(-F.col("patents"), "wipo_sector")).alias("sector"))


def missing_sector_prediction(t: Tables, learn_until: int = LEARN_UNTIL) -> DataFrame:
    """A predicted sector for every patent without one, and for those granted after ``learn_until``.

    The others, with a sector, are what the model learns from.  Returns
    patent_id, year, the stored ``wipo_sector`` for comparison and
    ``predicted_sector``, which is null only if there was nothing to learn from.
    """
    patents = t.patent_classifications.join(t.patent_years.select("patent_id", "year"), "patent_id")
    learnt_from = (F.col("year") <= learn_until) & F.col("wipo_sector").isNotNull()
    asked = patents.where(~learnt_from)
    return (_codes(asked, "patent_id", "year", "wipo_sector").join(sector_of_codes(patents.where(learnt_from)), ["depth", "code"], "left")
            .groupBy("patent_id", "year", "wipo_sector")
            .agg(F.max_by("sector", F.when(F.col("sector").isNotNull(), F.col("depth"))).alias("predicted_sector")))
