"""Malformed lines of delimited text: stored verbatim, and mended among the rows."""

from grantscope.sources.line_log import store_lines

# Made up for the test: fields with tabs, quotes and line breaks, lines with too few and too many fields.
TEXT = ('line_no\tname\tnote\n1\tplain\tfine\n2\tshort\n3\tlong\tx\textra\n4\t"a\tb"\t"two\nlines"\n'
        '5\t"tab\there\nand ""quotes"""\n6\t\t\n7\t"q"\t \tmore\t\n8\n')


def test_malformed_lines_are_kept_as_they_came(spark, scratch):
    for part in "ab":
        with open(f"{scratch}/{part}.tsv", "w", newline="") as file:
            file.write(TEXT if part == "a" else "line_no\tname\tnote\n9\tother file\n")
    got = store_lines(spark, f"{scratch}/*.tsv", ["line_no", "name", "note"], f"{scratch}/out")
    assert {tuple(r) for r in got.collect()} == {
        (2, "short", 2, "2\tshort"), (3, "long", 4, "3\tlong\tx\textra"), (5, "short", 2, '5\t"tab\there\nand ""quotes"""'),
        (7, "long", 5, '7\t"q"\t \tmore\t'), (8, "short", 1, "8"), (9, "short", 2, "9\tother file")}
    rows = {r.line_no: (r.name, r.note) for r in spark.read.parquet(f"{scratch}/out/rows").collect()}
    assert len(rows) == 9
    assert rows["4"] == ("a\tb", "two\nlines") and rows["2"] == ("short", None) and rows["3"] == ("long", "x")
    assert rows["5"] == ('tab\there\nand "quotes"', None)
