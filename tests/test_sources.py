"""Plain delimited reading and catalog registration (file contents made up for the test)."""

from pyspark.sql import functions as F

from grantscope.plans import warehouse
from grantscope.sources.delimited import read_delimited


def test_plain_tab_separated_is_read_leniently(spark, tmp_path):
    path = tmp_path / "extract.tsv"
    path.write_text(
        "unused\tid\tname\n"
        "a\t1\tplain\n"
        "a\t2\n"
        "a\t3\tx\textra\n"
        'a\t4\t"say ""hi"""\n'
        "a\tNA\t \n"
    )
    rows = read_delimited(spark, str(path), ["id", "name"]).orderBy("_ord").select("id", "name").collect()
    assert [tuple(r) for r in rows] == [("1", "plain"), ("2", None), ("3", "x"), ("4", 'say "hi"'), (None, " ")]


def test_quoted_line_breaks_with_multiline(spark, tmp_path):
    path = tmp_path / "multi.tsv"
    path.write_text('id\ttext\n1\t"two\nlines"\n2\tone\n')
    rows = read_delimited(spark, str(path), ["id", "text"], multiline=True).orderBy("_ord").collect()
    assert [(r.id, r.text) for r in rows] == [("1", "two\nlines"), ("2", "one")]


def test_register_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "wh")
    warehouse.load_warehouse(spark, sf001, target, audit=False)
    names = warehouse.register_tables(spark, target, "grantscope_test")
    assert len(names) == 6
    n = spark.sql("SELECT COUNT(*) FROM grantscope_test.patents").first()[0]
    assert n == warehouse.StoredTables(spark, target).patents.count()
    years = spark.table("grantscope_test.patents").where(F.col("year") == 2010).count()
    assert years > 0
