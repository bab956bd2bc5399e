import datetime as dt

from pyspark.sql import functions as F

from grantscope.functions import (
    full_name,
    nullify_missing,
    parse_flag,
    parse_integer_text,
    parse_integral_number,
    parse_iso_date,
    parse_number,
    percent_half_up,
    strip_blanks,
    truncate_rounded,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_case_sensitive(spark):
    got = _one(spark, nullify_missing, ["NA", "na", " NA", "", None, "NULL", "Null", "#N/A N/A", "x"])
    assert got == [None, "na", " NA", None, None, None, "Null", None, "x"]


def test_dates_parse_only_exact_real_days_in_range(spark):
    values = ["2011-02-15", "2011-02-30", "1074-08-14", "2003-13-01", "0000-00-00", "20110215", " 2011-02-15",
              "2011-2-5", "2011-02-15\n", "not a date", "", None, "1678-01-01", "2261-12-31", "2262-01-01"]
    got = _one(spark, parse_iso_date, values)
    assert got == [dt.date(2011, 2, 15), None, None, None, None, None, None, None, None, None, None, None,
                   dt.date(1678, 1, 1), dt.date(2261, 12, 31), None]


def test_integer_text(spark):
    got = _one(spark, parse_integer_text, ["12", "-3", "+3", "1.0", " 4", "4 ", "99999999999", "", None])
    assert got == [12, -3, None, None, None, None, None, None, None]


def test_integral_numbers_accept_whole_decimals(spark):
    got = _one(spark, parse_integral_number, ["2", "2.0", "2.5", "3e0", "", "NULL", None, "x"])
    assert got == [2, 2, None, 3, None, None, None, None]


def test_numbers(spark):
    got = _one(spark, parse_number, ["-24.022848", "1e3", ".5", "abc", "", None, "Infinity"])
    assert got == [-24.022848, 1000.0, 0.5, None, None, None, None]


def test_flags(spark):
    assert _one(spark, parse_flag, ["0", "1", "2", " 1", None]) == [0, 1, None, None, None]


def test_strip_blanks_removes_spaces_and_tabs_at_ends_only(spark):
    assert _one(spark, strip_blanks, ["  7  ", "7\t", "\t 7 8 \n", "7"]) == ["7", "7", "7 8", "7"]


def test_full_name(spark):
    df = spark.createDataFrame(
        [("Ada", "Lovelace"), (" Ada", None), (None, "Byron "), (None, None), ("", "")], "f string, l string"
    )
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Ada Lovelace", "Ada", "Byron", None, None]


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (1, 8), (5, 0), (0, 7)], "p long, w long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("w"))).collect()]
    assert got == [1.01, 33.33, 66.67, 12.5, None, 0.0]


def test_truncate_after_rounding(spark):
    df = spark.createDataFrame([(2.9999999999,), (-1.5,), (416345.7,), (None,)], "v double")
    assert [r[0] for r in df.select(truncate_rounded(F.col("v"))).collect()] == [3, -1, 416345, None]
