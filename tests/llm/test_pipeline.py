"""Every stage of the corpus pipeline on odd rows; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, score string"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "ku", "la", "mo", "ne") for b in ("ra", "sti", "tum", "vel", "xo", "zim")]


def text(seed, words=60):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) + "." for _ in range(words // 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that call texts with one word toxic, and a benchmark of one item."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(1000, 1200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, text("item", 24)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def rows():
    odd = [(1, text(1), "a"), (1, text(2), "b"), (2, text(1), "c"), (3, text(3), None), (3, text(3), None),
           (4, None, "d"), (5, "", "e"), (None, text(4), "f"), (6, f"{text(5)}\n{text('item', 24)}\n{text(6)}", "g")]
    return odd + [(i, text(i) + (" grumblefoo" * 3 if i % 2 else ""), "label") for i in range(1000, 1200)]


def after(spark, folder, stage, rows, schema=SCHEMA):
    docs = stage(spark, spark.createDataFrame(rows, schema), folder)
    assert docs.columns == [column.split()[0] for column in schema.split(", ")]
    return [tuple(r) for r in docs.collect()]


def key(row):
    return str(row)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:-1]])
def test_an_empty_table_stays_empty(spark, folder, stage):
    assert after(spark, folder, stage, []) == []


def test_toxic_rows_go(spark, folder, rows):
    """The model is a learnt one, so a few of the 200 labelled rows may fall on the wrong side."""
    left = after(spark, folder, pipeline.reject_toxic, rows)
    clean = [r for r in rows if "grumblefoo" not in (r[1] or "")]
    assert sum("grumblefoo" in (r[1] or "") for r in left) <= 5
    assert sum(r in left for r in clean) >= 0.95 * len(clean)
    assert [r for r in left if r[0] == 3] == rows[3:5]


def test_repeated_lines_go_and_lengths_follow(spark, folder):
    run = text("run", 48)
    rows = [(1, f"{run}\nfirst", None, 0), (2, f"second\n{run}", None, 0), (3, None, "x", 0), (4, "", "y", 5)]
    left = {r[0]: r[1:] for r in after(spark, folder, pipeline.remove_repeated_lines, rows, SCHEMA + ", n_chars int")}
    assert left[1] == (rows[0][1], None, len(rows[0][1])) and left[2][0].strip() == "second"
    assert left[3] == (None, "x", None) and left[4] == ("", "y", 0)


def test_one_of_identical_rows_stays_and_no_other_text_goes(spark, folder, rows):
    left = after(spark, folder, pipeline.keep_one_of_near_duplicates, rows[:9])
    assert sorted(r[1] or "" for r in left) == sorted({r[1] or "" for r in rows[:9]})
    assert (1, text(1), "a") in left and (1, text(2), "b") in left


def test_leaks_go(spark, folder, rows):
    left = after(spark, folder, pipeline.reject_benchmark_leaks, rows[:9])
    assert sorted(left, key=key) == sorted(rows[:8], key=key)


def test_the_whole_pipeline_packs_what_is_left(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    # The copy 2 lost all its lines, and of the texts without words the smallest id stays.
    assert {1, 2, 3, None} <= packed and packed.isdisjoint({4, 5, 6})
