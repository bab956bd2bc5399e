"""Caller-supplied SQL over the warehouse tables, with bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans.warehouse import TABLE_ORDER

# Rankings that callers may use like tables in their own SQL.  Ranks come from how
# many have each count, so no window holds a whole sector or country.
RANKING_FUNCTIONS = {
    "ranked_sector_companies": """
(min_patents INT)
RETURNS TABLE (wipo_sector STRING, company_id STRING, patent_count BIGINT, sector_rank BIGINT)
RETURN WITH counts AS (
    SELECT c.wipo_sector AS sector, pc.company_id, COUNT(*) AS patents
    FROM patent_classifications c JOIN patent_companies pc ON pc.patent_id = c.patent_id
    WHERE c.wipo_sector IS NOT NULL
    GROUP BY c.wipo_sector, pc.company_id
), ranks AS (
    SELECT sector, patents, 1 + SUM(COUNT(*)) OVER (PARTITION BY sector ORDER BY patents DESC) - COUNT(*) AS place
    FROM counts GROUP BY sector, patents
)
SELECT counts.sector, counts.company_id, counts.patents, ranks.place
FROM counts JOIN ranks ON ranks.sector = counts.sector AND ranks.patents = counts.patents
WHERE counts.patents >= ranked_sector_companies.min_patents
""",
    "ranked_country_inventors": """
(min_patents INT)
RETURNS TABLE (country STRING, inventor_id STRING, patent_count BIGINT, country_rank BIGINT)
RETURN WITH counts AS (
    SELECT i.country AS place_of, l.inventor_id, l.patents
    FROM (SELECT inventor_id, COUNT(*) AS patents FROM patent_inventors GROUP BY inventor_id) l
    JOIN inventors i ON i.inventor_id = l.inventor_id
    WHERE i.country IS NOT NULL
), ranks AS (
    SELECT place_of, patents, 1 + SUM(COUNT(*)) OVER (PARTITION BY place_of ORDER BY patents DESC) - COUNT(*) AS place
    FROM counts GROUP BY place_of, patents
)
SELECT counts.place_of, counts.inventor_id, counts.patents, ranks.place
FROM counts JOIN ranks ON ranks.place_of = counts.place_of AND ranks.patents = counts.patents
WHERE counts.patents >= ranked_country_inventors.min_patents
""",
}

# A sample question in the form analysts write: a ranking, one of the six tables
# and a bound threshold (never pasted into the text).
SECTOR_LEADERS_SQL = """
WITH leaders AS (
    SELECT * FROM ranked_sector_companies(:min_patents)
)
SELECT l.wipo_sector, co.name AS company_name, l.patent_count, l.sector_rank
FROM leaders l
JOIN companies co ON co.company_id = l.company_id
"""


def run_sql(spark: SparkSession, tables, sql_text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``sql_text`` with the six warehouse tables visible under their names.

    ``tables`` is any tables object (clean or stored).  Parameters are bound
    through ``args`` (``:name`` markers), so values are never spliced into
    the text.  The :data:`RANKING_FUNCTIONS` can be queried like tables.  Views
    of the caller that have the tables' names are back in place afterwards.
    """
    held = {view.name for view in spark.catalog.listTables() if view.isTemporary} & set(TABLE_ORDER)
    callers = {name: spark.table(name) for name in held}
    try:
        for name in TABLE_ORDER:
            getattr(tables, name).createOrReplaceTempView(name)
        for name, definition in RANKING_FUNCTIONS.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")
        return spark.sql(sql_text, args=args or {})
    finally:
        for name in RANKING_FUNCTIONS:
            spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
        for name in TABLE_ORDER:
            spark.catalog.dropTempView(name)
        for name, view in callers.items():
            view.createOrReplaceTempView(name)
