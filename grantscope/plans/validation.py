"""Validation of raw extracts: profiles, type violations, key rejects and orphans.

These jobs explain what the cleaning jobs drop and why, so a data team can
audit a load.  All run as ordinary scans and aggregations; none collects
rows to the Spark driver.
"""

from __future__ import annotations

from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import (
    is_integer_text,
    is_missing,
    is_number_text,
    nullify_missing,
    parse_iso_date,
    strip_blanks,
)
from grantscope.schemas import EXTRACT_NAMES, KEY_WIDTHS
from grantscope.sources.extracts import Extracts

if TYPE_CHECKING:
    from grantscope.plans.cleaning import CleanTables

DEPENDENT_EXTRACTS = (
    "patent_abstracts", "patent_applications", "inventor_mentions", "assignee_mentions", "cpc_entries",
    "wipo_entries",
)
# Extracts whose patent ids may carry padding that the cleaning jobs strip.
PADDED_ID_EXTRACTS = ("cpc_entries", "wipo_entries")
# Texts longer than a digest are shuffled as one.
DIGEST_FROM = 64

# Longest text, in characters, that the warehouse takes from each extract column.
TEXT_WIDTHS = {
    "patent_abstracts": {"patent_id": 20},
    "patent_applications": {"patent_id": 20},
    "locations": {"disambig_city": 128, "disambig_state": 20, "disambig_country": 16},
    "inventor_mentions": {"patent_id": 20, "inventor_id": 128, "disambig_inventor_name_first": 255,
                          "disambig_inventor_name_last": 255},
    "assignee_mentions": {"patent_id": 20, "assignee_id": 36, "disambig_assignee_organization": 256},
    "cpc_entries": {"patent_id": 20, "cpc_section": 10, "cpc_class": 20, "cpc_subclass": 20, "cpc_group": 32,
                    "cpc_type": 36},
    "wipo_entries": {"patent_id": 20, "wipo_sector_title": 60, "wipo_field_title": 255},
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_profile(extracts: Extracts, names=EXTRACT_NAMES) -> DataFrame:
    """Per extract and column (every column the file carries but ``line_no``):
    lines, missing values and distinct present values.

    Each extract is unpivoted to ``(column_name, value)`` and aggregated once;
    the distinct count is planned as a pre-aggregation on ``(column, value)``,
    so a column with one dominant value does not concentrate in one task.  Long
    texts are told apart by their digests, which keeps abstracts out of the
    shuffle.  An extract without lines has a row of zeros per column.
    """
    frames = []
    for name in names:
        extracts.require(name)
        df = extracts.as_stored(name)
        cols = [c for c in df.columns if c != "line_no"]
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        listed = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
        present = nullify_missing("value")
        counts = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(is_missing("value")).alias("missing"),
            F.count_distinct(F.when(F.length("value") > DIGEST_FROM, F.sha2(present, 256)).otherwise(present))
            .alias("distinct_values"),
        )
        frames.append(listed.join(counts, "column_name", "left").na.fill(0).select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "missing", "distinct_values"))
    return _union(frames)


def grant_type_violations(extracts: Extracts) -> DataFrame:
    """Grant-extract values present but unable to take their warehouse type.

    One row per line and offending column: a date that is not an exact real
    ``yyyy-MM-dd`` day in 1678-2261, a claim count that is not integer text, a
    withdrawn flag other than ``0``/``1``, or a patent id longer than the key
    allows.  A narrow, shuffle-free scan.
    """
    g = extracts.patent_grants
    checks = [
        ("patent_id", F.length("patent_id") > KEY_WIDTHS["patent_id"]),
        ("patent_date", parse_iso_date("patent_date").isNull()),
        ("num_claims", ~is_integer_text("num_claims")),
        ("withdrawn", ~F.col("withdrawn").isin("0", "1")),
    ]
    candidates = F.array(*[
        F.when(~is_missing(col) & bad, F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")))
        for col, bad in checks
    ])
    return (
        g.select("line_no", "patent_id", F.explode(F.filter(candidates, lambda c: c.isNotNull())).alias("v"))
        .select("line_no", "patent_id", "v.column_name", "v.value")
    )


def _fits_integer(column: str) -> Column:
    return is_integer_text(column) & F.col(column).try_cast("int").isNotNull()


def _fits_integral(column: str) -> Column:
    whole = F.regexp_replace(column, r"[.]0+\z", "")
    return is_integer_text(whole) & whole.try_cast("int").isNotNull()


# Extract columns that become dates and numbers, with the test each value must pass.
TYPED_COLUMNS = {
    "patent_applications": {"filing_date": lambda c: parse_iso_date(c).isNotNull()},
    "locations": {"latitude": is_number_text, "longitude": is_number_text},
    "inventor_mentions": {"inventor_sequence": _fits_integer},
    "assignee_mentions": {"assignee_sequence": _fits_integer, "assignee_type": _fits_integral},
    "wipo_entries": {"wipo_field_id": is_number_text},
}


def warehouse_type_violations(extracts: Extracts) -> DataFrame:
    """Values of all extracts but the grants that are present yet too long or of the wrong type.

    One row per line and offending column, with the text as it stands.  Padding
    around classification entries' patent ids does not count towards their length.
    """
    frames = []
    for name, widths in TEXT_WIDTHS.items():
        checks = {}
        for column, width in widths.items():
            padded = column == "patent_id" and name in PADDED_ID_EXTRACTS
            checks[column] = F.length(strip_blanks(column) if padded else F.col(column)) > width
        checks |= {column: ~fits(column) for column, fits in TYPED_COLUMNS.get(name, {}).items()}
        found = F.array(*[
            F.when(~is_missing(column) & bad, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")))
            for column, bad in checks.items()
        ])
        frames.append(extracts[name].select("line_no", F.explode(F.array_compact(found)).alias("v")).select(
            F.lit(name).alias("table_name"), "line_no", "v.column_name", "v.value"))
    return _union(frames)


def _listed_positions(mentions: DataFrame, entity: str, position: str) -> DataFrame:
    """Distinct (patent, entity, position text) with their first line, and that of the pair as ``pair_first``.

    The window deals the mentions out by pair, which serves the grouping too:
    they are shuffled once.
    """
    pair = Window.partitionBy("patent_id", entity)
    listed = mentions.select("patent_id", entity, position, "line_no", F.min("line_no").over(pair).alias("pair_first"))
    return listed.groupBy("patent_id", entity, position).agg(
        F.min("line_no").alias("first_line"), F.min("pair_first").alias("pair_first"))


def repeated_company_links(t: CleanTables) -> DataFrame:
    """Later listings of a company on a patent, with another position than an earlier one."""
    listed = _listed_positions(t.counted_assignee_mentions, "company_id", "assignee_sequence")
    return listed.where("first_line > pair_first").select("patent_id", "company_id", "assignee_sequence")


def link_key_rejects(t: CleanTables) -> DataFrame:
    """Candidate patent-inventor links that the link table's key refuses.

    Candidates are the distinct ``(patent, inventor, position text)`` triples
    of mentions on kept patents, each placed at its first line.  A candidate
    without an inventor id is refused as ``null_key``; one whose pair already
    has an earlier candidate is refused as ``duplicate_key``.  The kept
    candidates are exactly the link table.
    """
    listed = _listed_positions(t.inventor_mention_lines, "inventor_id", "inventor_sequence")
    reason = F.when(F.col("inventor_id").isNull(), "null_key").when(F.col("first_line") > F.col("pair_first"), "duplicate_key")
    return listed.select("patent_id", "inventor_id", "inventor_sequence", reason.alias("reason")).where("reason IS NOT NULL")


def orphan_rows(extracts: Extracts) -> DataFrame:
    """Per dependent extract: lines whose patent id has no grant line at all.

    The grant ids are reduced to a distinct set once; each extract is then
    left-joined to it and counted in the same pass, giving both totals from a
    single scan per extract.
    """
    grant_ids = extracts.patent_grants.select("patent_id").distinct().withColumn("_hit", F.lit(True))
    frames = []
    for name in DEPENDENT_EXTRACTS:
        pid = extracts[name].select(
            (strip_blanks("patent_id") if name in PADDED_ID_EXTRACTS else F.col("patent_id")).alias("patent_id")
        )
        counted = pid.join(grant_ids, "patent_id", "left").agg(
            F.count_if(F.col("_hit").isNull()).alias("orphan_rows"), F.count(F.lit(1)).alias("total_rows")
        )
        frames.append(counted.select(F.lit(name).alias("table_name"), "orphan_rows", "total_rows"))
    return _union(frames)
