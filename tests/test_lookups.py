"""Stored entities: lookups find what a search of the whole table finds, and read little of it."""

from grantscope.plans.catalogue import PRIMARY_KEYS, build_catalogue
from grantscope.plans.cleaning import CleanTables
from grantscope.plans.lookups import look_up, store_entities
from grantscope.plans.warehouse import StoredTables
from grantscope.schemas import WAREHOUSE
from grantscope.sources.extracts import Extracts


def rows_scanned(found):
    """Rows that the file scan of an already collected result passed on, before the exact filter."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_share_of_the_rows(spark, data_root, scratch):
    clean = CleanTables(Extracts(spark, f"{data_root}/sf0.1"))
    stored = store_entities(spark, clean, f"{scratch}/layout", rows_per_file=500, row_group_bytes=1 << 16)
    people, firms = stored.inventors.toPandas(), stored.companies.toPandas()
    assert len(people) == clean.inventors.count() and len(firms) == clean.companies.count()
    place = people[people.country == "DE"].dropna(subset=["city"]).iloc[0]
    name = firms.name.dropna().iloc[len(firms) // 2]
    for table, frame, asked in ((stored.inventors, people, {"country": "DE"}), (stored.inventors, people, {"country": None}),
                                (stored.inventors, people, {"country": "DE", "city": place.city}),
                                (stored.companies, firms, {"name": name}), (stored.companies, firms, {"name": name + "?"})):
        found, expected = look_up(table, **asked), frame
        for column, value in asked.items():
            expected = expected[expected[column].isna() if value is None else expected[column] == value]
        assert {r[0] for r in found.collect()} == set(expected.iloc[:, 0])
        assert rows_scanned(found) <= len(expected) + 0.3 * len(frame), asked


def test_catalogue_counts_every_column(spark, sf001, scratch):
    listed = build_catalogue(spark, sf001, scratch, "catalogue_test").collect()
    stored = StoredTables(spark, scratch)
    for name, schema in WAREHOUSE.items():
        rows = stored.table(name).toPandas()
        columns = [r for r in listed if r.table_name == name]
        assert [(r.column_name, r.position, r.data_type) for r in columns] == [
            (f.name, i, f.dataType.simpleString()) for i, f in enumerate(schema, start=1)]
        assert tuple(r.column_name for r in columns if r.in_key) == PRIMARY_KEYS[name]
        for r in columns:
            distinct = rows[r.column_name].nunique()
            assert (r.row_count, r.null_count) == (len(rows), rows[r.column_name].isna().sum())
            assert abs(r.distinct_count - distinct) <= max(1, 0.1 * distinct), r


def test_statistics_change_the_join_order(spark, sf001, scratch):
    build_catalogue(spark, sf001, scratch, "catalogue_plans")
    text = """SELECT count(*) FROM catalogue_plans.patent_inventors l JOIN catalogue_plans.inventors i USING (inventor_id)
              JOIN catalogue_plans.patent_classifications c USING (patent_id) WHERE c.cpc_subclass = 'G06F'"""
    joined = lambda: [table for table in spark.sql(text)._jdf.queryExecution().optimizedPlan().toString().split("Relation ")[1:]]
    written = [table.split("[")[0] for table in joined()]
    settings = ("spark.sql.cbo.enabled", "spark.sql.cbo.joinReorder.enabled")
    try:
        for setting in settings:
            spark.conf.set(setting, "true")
        planned = [table.split("[")[0] for table in joined()]
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    assert sorted(planned) == sorted(written) and planned != written
