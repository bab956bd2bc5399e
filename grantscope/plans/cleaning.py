"""Cleaning jobs: eight raw extracts in, six typed warehouse tables out.

Each table is a lazy DataFrame built from the extracts.  Nothing runs until a
sink or a query asks for rows, and a query that needs only some tables or
columns pulls only those through the plan.

Decisions shared by all tables:

* A missing value is NULL or one of the tokens in
  :data:`grantscope.functions.MISSING_TOKENS`; it becomes NULL.
* "First" always means the smallest ``line_no`` of the extract.
* A patent is kept when its first grant line dated 2000-2025 has a patent id
  and a title.  Later lines never change that decision.  Abstracts and
  applications only add columns, so the kept set and every column that comes
  from the grant line are derived from the grant extract alone
  (:attr:`CleanTables.patent_core`); the full :attr:`CleanTables.patents`
  adds the first abstract and the first application of each kept patent.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions import (
    full_name,
    nullify_missing,
    parse_flag,
    parse_integer_text,
    parse_integral_number,
    parse_iso_date,
    parse_number,
    strip_blanks,
)
from grantscope.operators.dedup import first_by
from grantscope.schemas import (
    COMPANIES,
    INVENTORS,
    LOCATIONS,
    PATENT_CLASSIFICATIONS,
    PATENT_COMPANIES,
    PATENT_INVENTORS,
    PATENTS,
)
from grantscope.sources.extracts import Extracts

FIRST_YEAR = 2000
LAST_YEAR = 2025


def _conform(df: DataFrame, schema) -> DataFrame:
    """Columns in the declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_grant_lines(raw: DataFrame) -> DataFrame:
    """Grant-extract lines with typed values (missing values as NULL).

    Text is cleaned in one projection and parsed in the next, so each parsed
    value is computed from a column rather than from a repeated copy of the
    cleaning expression.  Works on batch and streaming DataFrames alike.
    """
    g = raw.select(
        "line_no",
        nullify_missing("patent_id").alias("patent_id"),
        nullify_missing("patent_title").alias("title"),
        nullify_missing("patent_date").alias("_date_text"),
        nullify_missing("patent_type").alias("patent_type"),
        nullify_missing("num_claims").alias("_claims_text"),
        "withdrawn",
    )
    dated = g.withColumn("grant_date", parse_iso_date("_date_text"))
    return dated.select(
        "line_no", "patent_id", "title", "grant_date", F.year("grant_date").alias("year"), "patent_type",
        parse_integer_text("_claims_text").alias("num_claims"), parse_flag("withdrawn").alias("withdrawn"),
    )


def in_year_window(grants: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Typed grant lines that can decide a patent: an id and a grant year in the window."""
    return grants.where(F.col("patent_id").isNotNull() & F.col("year").between(first_year, last_year))


def typed_inventor_mentions(raw: DataFrame) -> DataFrame:
    """Inventor-mention lines with missing values as NULL (patent ids kept verbatim)."""
    return raw.select(
        "line_no",
        "patent_id",
        nullify_missing("inventor_id").alias("inventor_id"),
        nullify_missing("inventor_sequence").alias("inventor_sequence"),
        nullify_missing("disambig_inventor_name_first").alias("first_name"),
        nullify_missing("disambig_inventor_name_last").alias("last_name"),
        nullify_missing("location_id").alias("location_id"),
    )


def named_assignee_mentions(raw: DataFrame) -> DataFrame:
    """Assignee-mention lines with an assignee id and an organisation name."""
    return raw.select(
        "line_no",
        "patent_id",
        nullify_missing("assignee_id").alias("company_id"),
        nullify_missing("assignee_sequence").alias("assignee_sequence"),
        nullify_missing("disambig_assignee_organization").alias("name"),
        nullify_missing("assignee_type").alias("assignee_type"),
        nullify_missing("location_id").alias("location_id"),
    ).where(F.col("company_id").isNotNull() & F.col("name").isNotNull())


class CleanTables:
    """The six warehouse tables (plus locations) derived from raw extracts."""

    def __init__(self, extracts: Extracts, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 kept_patent_ids: DataFrame | None = None, kept_mentions: dict[str, DataFrame] | None = None):
        """``kept_patent_ids`` lets the link and entity tables use an already
        stored patents table (one ``patent_id`` column) instead of deriving the
        kept set again from the grant extract.  ``kept_mentions`` does the same
        for the mentions on those patents, by name of their extract."""
        self.extracts = extracts
        self.first_year = first_year
        self.last_year = last_year
        self._kept_override = kept_patent_ids
        self._mentions = kept_mentions or {}

    # ------------------------------------------------------------------ patents
    @cached_property
    def grant_lines(self) -> DataFrame:
        """Grant lines with typed values (missing values as NULL)."""
        return typed_grant_lines(self.extracts.patent_grants)

    @cached_property
    def grant_decisions(self) -> DataFrame:
        """Per patent id, its first grant line dated within the year window."""
        return first_by(in_year_window(self.grant_lines, self.first_year, self.last_year), ["patent_id"], "line_no")

    @cached_property
    def patent_core(self) -> DataFrame:
        """Kept patents with the columns that come from the grant line."""
        return self.grant_decisions.where(F.col("title").isNotNull()).select(
            "patent_id", "title", "grant_date", "year", "patent_type", "num_claims", "withdrawn"
        )

    @cached_property
    def kept_patent_ids(self) -> DataFrame:
        """Ids of kept patents, from a hash aggregate over one long per line.

        The deciding line's title flag rides in the low bit of its line
        number (``2 * line_no + missing_title``), so ``min`` of that long
        picks the first in-window line and carries its outcome.  Only ids and
        longs are shuffled, never titles.
        """
        if self._kept_override is not None:
            return self._kept_override.select("patent_id")
        return self._deciding_lines.where(F.pmod(F.col("_first"), F.lit(2)) == 0).select("patent_id")

    @cached_property
    def untitled_patent_ids(self) -> DataFrame:
        """Ids of patents refused because their deciding grant line has no title."""
        return self._deciding_lines.where(F.pmod(F.col("_first"), F.lit(2)) == 1).select("patent_id")

    @cached_property
    def _deciding_lines(self) -> DataFrame:
        lines = in_year_window(self.grant_lines, self.first_year, self.last_year)
        packed = F.col("line_no") * 2 + F.when(F.col("title").isNull(), 1).otherwise(0)
        return lines.groupBy("patent_id").agg(F.min(packed).alias("_first"))

    @cached_property
    def patent_years(self) -> DataFrame:
        """Kept patents with only their grant year and type (narrow, for counting)."""
        in_window = in_year_window(self.grant_lines, self.first_year, self.last_year).withColumn(
            "has_title", F.col("title").isNotNull())
        first = first_by(in_window, ["patent_id"], "line_no", ["has_title", "year", "patent_type"])
        return first.where(F.col("has_title")).select("patent_id", "year", "patent_type")

    @cached_property
    def first_abstracts(self) -> DataFrame:
        a = self.extracts.patent_abstracts.select(
            "line_no", nullify_missing("patent_id").alias("patent_id"),
            nullify_missing("patent_abstract").alias("abstract"),
        ).where(F.col("patent_id").isNotNull())
        return first_by(a, ["patent_id"], "line_no", ["abstract"]).drop("line_no")

    @cached_property
    def first_applications(self) -> DataFrame:
        a = self.extracts.patent_applications.select(
            "line_no", nullify_missing("patent_id").alias("patent_id"),
            parse_iso_date(nullify_missing("filing_date")).alias("filing_date"),
        ).where(F.col("patent_id").isNotNull())
        return first_by(a, ["patent_id"], "line_no", ["filing_date"]).drop("line_no")

    @cached_property
    def patents(self) -> DataFrame:
        """One row per kept patent, with its first abstract and filing date."""
        joined = (
            self.patent_core.join(self.first_abstracts, "patent_id", "left")
            .join(self.first_applications, "patent_id", "left")
        )
        return _conform(joined, PATENTS)

    # ---------------------------------------------------------------- locations
    @cached_property
    def locations(self) -> DataFrame:
        """One row per location id: the values of its first line."""
        loc = self.extracts.locations.select(
            "line_no",
            nullify_missing("location_id").alias("location_id"),
            nullify_missing("disambig_city").alias("city"),
            nullify_missing("disambig_state").alias("state"),
            nullify_missing("disambig_country").alias("country"),
            parse_number(nullify_missing("latitude")).cast("float").alias("latitude"),
            parse_number(nullify_missing("longitude")).cast("float").alias("longitude"),
        ).where(F.col("location_id").isNotNull())
        return _conform(first_by(loc, ["location_id"], "line_no"), LOCATIONS)

    # ---------------------------------------------------------------- inventors
    @cached_property
    def inventor_mention_lines(self) -> DataFrame:
        """Inventor mentions on kept patents (ids matched exactly)."""
        if "inventor_mentions" in self._mentions:
            return self._mentions["inventor_mentions"]
        m = typed_inventor_mentions(self.extracts.inventor_mentions)
        return m.join(self.kept_patent_ids, "patent_id", "left_semi")

    @cached_property
    def counted_inventor_mentions(self) -> DataFrame:
        return self.inventor_mention_lines.where(F.col("inventor_id").isNotNull())

    @cached_property
    def inventors(self) -> DataFrame:
        """Each inventor's first counted mention, with its location."""
        return self._inventors_from(self.counted_inventor_mentions)

    def inventors_among(self, ids: DataFrame) -> DataFrame:
        """The inventors in ``ids``; other inventors' mentions are left out before any are grouped."""
        mentions = typed_inventor_mentions(self.extracts.inventor_mentions).join(ids, "inventor_id", "left_semi")
        return self._inventors_from(mentions.join(self.kept_patent_ids, "patent_id", "left_semi"))

    def _inventors_from(self, mentions: DataFrame) -> DataFrame:
        first = first_by(mentions, ["inventor_id"], "line_no", ["first_name", "last_name", "location_id"])
        loc = self.locations.select("location_id", "country", "city", "state", "latitude", "longitude")
        joined = first.join(loc, "location_id", "left").withColumn(
            "full_name", full_name("first_name", "last_name")
        )
        return _conform(joined, INVENTORS)

    @cached_property
    def patent_inventors(self) -> DataFrame:
        """One link per patent and inventor; the first mention sets the position."""
        mentions = self.counted_inventor_mentions.select(
            "patent_id", "inventor_id", "line_no", parse_integer_text("inventor_sequence").alias("inventor_sequence")
        )
        first = first_by(mentions, ["patent_id", "inventor_id"], "line_no", ["inventor_sequence"])
        return _conform(first, PATENT_INVENTORS)

    # ---------------------------------------------------------------- companies
    @cached_property
    def counted_assignee_mentions(self) -> DataFrame:
        """Named assignee mentions on kept patents."""
        if "assignee_mentions" in self._mentions:
            return self._mentions["assignee_mentions"]
        m = named_assignee_mentions(self.extracts.assignee_mentions)
        return m.join(self.kept_patent_ids, "patent_id", "left_semi")

    @cached_property
    def companies(self) -> DataFrame:
        """Each company's first named mention, with its location."""
        return self._companies_from(self.counted_assignee_mentions)

    def companies_among(self, ids: DataFrame) -> DataFrame:
        """The companies in ``ids``; other companies' mentions are left out before any are grouped."""
        mentions = named_assignee_mentions(self.extracts.assignee_mentions).join(ids, "company_id", "left_semi")
        return self._companies_from(mentions.join(self.kept_patent_ids, "patent_id", "left_semi"))

    def _companies_from(self, mentions: DataFrame) -> DataFrame:
        first = first_by(mentions, ["company_id"], "line_no", ["name", "assignee_type", "location_id"])
        loc = self.locations.select("location_id", "country", "city")
        joined = first.join(loc, "location_id", "left").withColumn(
            "assignee_type", parse_integral_number("assignee_type")
        )
        return _conform(joined, COMPANIES)

    @cached_property
    def patent_companies(self) -> DataFrame:
        """One link per patent and company; positions are not renumbered."""
        mentions = self.counted_assignee_mentions.select(
            "patent_id", "company_id", "line_no", parse_integer_text("assignee_sequence").alias("assignee_sequence")
        )
        first = first_by(mentions, ["patent_id", "company_id"], "line_no", ["assignee_sequence"])
        return _conform(first, PATENT_COMPANIES)

    # ------------------------------------------------------------ classifications
    @cached_property
    def first_inventional_cpc(self) -> DataFrame:
        c = self.extracts.cpc_entries.select(
            "line_no",
            strip_blanks("patent_id").alias("patent_id"),
            nullify_missing("cpc_section").alias("cpc_section"),
            nullify_missing("cpc_class").alias("cpc_class"),
            nullify_missing("cpc_subclass").alias("cpc_subclass"),
            nullify_missing("cpc_group").alias("cpc_group"),
            F.col("cpc_type"),
        ).where(F.col("cpc_type") == "inventional")
        return first_by(c, ["patent_id"], "line_no")

    @cached_property
    def first_wipo(self) -> DataFrame:
        w = self.extracts.wipo_entries.select(
            "line_no",
            strip_blanks("patent_id").alias("patent_id"),
            parse_number(nullify_missing("wipo_field_id")).alias("wipo_field_id"),
            nullify_missing("wipo_sector_title").alias("wipo_sector"),
            nullify_missing("wipo_field_title").alias("wipo_field"),
        )
        return first_by(w, ["patent_id"], "line_no").drop("line_no")

    @cached_property
    def classification_candidates(self) -> DataFrame:
        """First inventional CPC row of each kept patent, with its first WIPO row."""
        cpc = self.first_inventional_cpc.join(self.kept_patent_ids, "patent_id", "left_semi")
        return cpc.join(self.first_wipo, "patent_id", "left")

    @cached_property
    def ungrouped_patent_ids(self) -> DataFrame:
        """Ids of kept patents whose first inventional CPC entry has no group, and so no classification row."""
        packed = F.col("line_no") * 2 + F.when(nullify_missing("cpc_group").isNull(), 1).otherwise(0)
        first = (self.extracts.cpc_entries.where(F.col("cpc_type") == "inventional")
                 .groupBy(strip_blanks("patent_id").alias("patent_id")).agg(F.min(packed).alias("_first")))
        return first.where(F.pmod(F.col("_first"), F.lit(2)) == 1).select("patent_id").join(
            self.kept_patent_ids, "patent_id", "left_semi")

    @cached_property
    def patent_classifications(self) -> DataFrame:
        """Classification rows whose chosen CPC group is present."""
        return _conform(
            self.classification_candidates.where(F.col("cpc_group").isNotNull()), PATENT_CLASSIFICATIONS
        )

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name."""
        return getattr(self, name)
