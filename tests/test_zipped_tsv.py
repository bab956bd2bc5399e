"""The zipped tab-separated reader on hand-made archives (contents made up for the test)."""

import zipfile

import pytest

from grantscope.sources.zipped_tsv import read_zipped_tsv, stage_archive


def _archive(path, text, member="extract.tsv"):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, text)
    return str(path)


def test_lenient_lines(spark, tmp_path):
    text = (
        "extra\tid\tname\n"
        "x\t1\tplain\n"
        "x\t2\n"
        "x\t3\tlong\tignored\tfields\n"
        'x\t4\t"tab\there"\n'
        'x\t5\t"say ""hi"""\n'
        'x\t6\t"two\nlines"\n'
        "x\tNA\t\n"
        "x\t8\t NA\n"
    )
    rows = read_zipped_tsv(spark, _archive(tmp_path / "a.zip", text), ["id", "name"]).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, "1", "plain"), (2, "2", None), (3, "3", "long"), (4, "4", "tab\there"), (5, "5", 'say "hi"'),
        (6, "6", "two\nlines"), (7, None, None), (8, "8", " NA"),
    ]


def test_many_archives_and_staging(spark, tmp_path):
    a = _archive(tmp_path / "one.zip", "id\tv\n1\ta\n2\tb\n")
    b = _archive(tmp_path / "two.zip", "v\tid\nc\t3\n")
    df = read_zipped_tsv(spark, f"{a},{b}", ["id", "v"])
    assert df.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in df.collect()) == [(1, "1", "a"), (1, "3", "c"), (2, "2", "b")]
    staged = stage_archive(spark, str(tmp_path), ["id", "v"], str(tmp_path / "staged"))
    assert staged.count() == 3


def test_missing_column_fails(spark, tmp_path):
    path = _archive(tmp_path / "bad.zip", "id\tother\n1\tx\n")
    with pytest.raises(Exception, match="lacks column"):
        read_zipped_tsv(spark, path, ["id", "name"]).collect()


def test_file_uris_are_accepted(spark, tmp_path):
    path = _archive(tmp_path / "u.zip", "id\n1\n2\n")
    assert read_zipped_tsv(spark, f"file:{path}", ["id"]).count() == 2
    assert read_zipped_tsv(spark, f"file://{tmp_path}", ["id"]).count() == 2
