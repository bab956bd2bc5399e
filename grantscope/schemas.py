"""Declared schemas: the raw extracts as read, and the six warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns each raw extract must carry.  Every value is text; ``line_no`` is the
# line's 1-based position in its extract and decides what "first" means.
EXTRACT_COLUMNS: dict[str, tuple[str, ...]] = {
    "patent_grants": (
        "patent_id", "patent_type", "patent_date", "patent_title", "wipo_kind", "num_claims", "withdrawn",
    ),
    "patent_abstracts": ("patent_id", "patent_abstract"),
    "patent_applications": (
        "application_id", "patent_id", "patent_application_type", "filing_date", "series_code",
    ),
    "locations": (
        "location_id", "disambig_city", "disambig_state", "disambig_country", "latitude", "longitude",
        "county_fips",
    ),
    "inventor_mentions": (
        "patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
        "disambig_inventor_name_last", "gender_code", "location_id",
    ),
    "assignee_mentions": (
        "patent_id", "assignee_sequence", "assignee_id", "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last", "disambig_assignee_organization", "assignee_type",
        "location_id",
    ),
    "cpc_entries": (
        "patent_id", "cpc_sequence", "cpc_section", "cpc_class", "cpc_subclass", "cpc_group", "cpc_type",
    ),
    "wipo_entries": (
        "patent_id", "wipo_field_sequence", "wipo_field_id", "wipo_sector_title", "wipo_field_title",
    ),
}

# The subset of each extract's columns that the cleaning jobs cannot do without.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patent_grants": ("patent_id", "patent_type", "patent_date", "patent_title", "num_claims", "withdrawn"),
    "patent_abstracts": ("patent_id", "patent_abstract"),
    "patent_applications": ("patent_id", "filing_date"),
    "locations": ("location_id", "disambig_city", "disambig_state", "disambig_country", "latitude", "longitude"),
    "inventor_mentions": (
        "patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
        "disambig_inventor_name_last", "location_id",
    ),
    "assignee_mentions": (
        "patent_id", "assignee_sequence", "assignee_id", "disambig_assignee_organization", "assignee_type",
        "location_id",
    ),
    "cpc_entries": ("patent_id", "cpc_section", "cpc_class", "cpc_subclass", "cpc_group", "cpc_type"),
    "wipo_entries": ("patent_id", "wipo_field_id", "wipo_sector_title", "wipo_field_title"),
}

EXTRACT_NAMES: tuple[str, ...] = tuple(EXTRACT_COLUMNS)


def extract_schema(name: str) -> T.StructType:
    """``line_no`` plus every column of the extract, all text."""
    fields = [T.StructField("line_no", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS[name]]
    return T.StructType(fields)


def _s(name: str, dtype: T.DataType = T.StringType(), nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


PATENTS = T.StructType([
    _s("patent_id", nullable=False), _s("title"), _s("abstract"), _s("filing_date", T.DateType()),
    _s("grant_date", T.DateType()), _s("year", T.IntegerType()), _s("patent_type"),
    _s("num_claims", T.IntegerType()), _s("withdrawn", T.ByteType()),
])

INVENTORS = T.StructType([
    _s("inventor_id", nullable=False), _s("first_name"), _s("last_name"), _s("full_name"), _s("country"),
    _s("city"), _s("state"), _s("latitude", T.FloatType()), _s("longitude", T.FloatType()),
])

COMPANIES = T.StructType([
    _s("company_id", nullable=False), _s("name"), _s("assignee_type", T.IntegerType()), _s("country"),
    _s("city"),
])

PATENT_INVENTORS = T.StructType([
    _s("patent_id", nullable=False), _s("inventor_id", nullable=False), _s("inventor_sequence", T.IntegerType()),
])

PATENT_COMPANIES = T.StructType([
    _s("patent_id", nullable=False), _s("company_id", nullable=False), _s("assignee_sequence", T.IntegerType()),
])

PATENT_CLASSIFICATIONS = T.StructType([
    _s("patent_id", nullable=False), _s("cpc_section"), _s("cpc_class"), _s("cpc_subclass"),
    _s("cpc_group", nullable=False), _s("cpc_type"), _s("wipo_field_id", T.DoubleType()), _s("wipo_sector"),
    _s("wipo_field"),
])

LOCATIONS = T.StructType([
    _s("location_id", nullable=False), _s("city"), _s("state"), _s("country"),
    _s("latitude", T.FloatType()), _s("longitude", T.FloatType()),
])

# Warehouse tables in load order: parents before the link tables that point at them.
WAREHOUSE: dict[str, T.StructType] = {
    "patents": PATENTS,
    "inventors": INVENTORS,
    "companies": COMPANIES,
    "patent_inventors": PATENT_INVENTORS,
    "patent_companies": PATENT_COMPANIES,
    "patent_classifications": PATENT_CLASSIFICATIONS,
}

# Longest text each key column may hold in the warehouse.
KEY_WIDTHS: dict[str, int] = {"patent_id": 20, "inventor_id": 128, "company_id": 36, "cpc_group": 32}
