"""What the queries need from a set of warehouse tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """Warehouse tables as DataFrames.

    Implemented by :class:`grantscope.plans.cleaning.CleanTables` (derived from
    raw extracts) and :class:`grantscope.plans.warehouse.StoredTables` (read
    from a loaded warehouse), so every query runs on either.
    """

    @property
    def patents(self) -> DataFrame: ...

    @property
    def patent_core(self) -> DataFrame:
        """Patents without abstract and filing date (the grant-line columns)."""

    @property
    def patent_years(self) -> DataFrame:
        """``patent_id``, ``year``, ``patent_type`` of every patent."""

    @property
    def kept_patent_ids(self) -> DataFrame: ...

    @property
    def inventors(self) -> DataFrame: ...

    @property
    def companies(self) -> DataFrame: ...

    @property
    def patent_inventors(self) -> DataFrame: ...

    @property
    def patent_companies(self) -> DataFrame: ...

    @property
    def patent_classifications(self) -> DataFrame: ...

    def inventors_among(self, ids: DataFrame) -> DataFrame:
        """The inventors whose ``inventor_id`` is in ``ids``."""

    def companies_among(self, ids: DataFrame) -> DataFrame:
        """The companies whose ``company_id`` is in ``ids``."""


class EntityLookup:
    """Entities picked by id from tables that hold them ready."""

    def inventors_among(self, ids: DataFrame) -> DataFrame:
        return self.inventors.join(ids, "inventor_id", "left_semi")

    def companies_among(self, ids: DataFrame) -> DataFrame:
        return self.companies.join(ids, "company_id", "left_semi")
