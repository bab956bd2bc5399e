"""Incremental jobs equal the batch jobs after lines arrive in chunks, across a restart."""

import os
import shutil
import time
from pathlib import Path

import pytest

from grantscope.plans.cleaning import CleanTables
from grantscope.sources.extracts import Extracts, read_extract, read_extract_stream
from grantscope.streaming import jobs as streaming
from grantscope.streaming import merged_table
from grantscope.streaming.merged_table import MergedTable
from tests.oracle import assert_same


def _chunks(spark, source_dir, name, work, n=4):
    staging = f"{work}/staging/{name}"
    (read_extract(spark, source_dir, name).repartitionByRange(n, "line_no").sortWithinPartitions("line_no")
     .write.mode("overwrite").parquet(staging))
    return sorted(f"{staging}/{f}" for f in os.listdir(staging) if f.startswith("part-"))


def _release(files, folder, start):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 5000
    for i, f in enumerate(files, start=start):
        target = f"{folder}/chunk-{i:05d}.parquet"
        shutil.copyfile(f, target)
        os.utime(target, (base + i, base + i))


@pytest.fixture()
def feed(spark, sf001, tmp_path):
    work = str(tmp_path)

    def make(names):
        chunks = {n: _chunks(spark, sf001, n, work) for n in names}
        folders = {n: f"{work}/arriving/{n}" for n in names}

        def wave(first: bool):
            for n, files in chunks.items():
                half = len(files) // 2
                _release(files[:half] if first else files[half:], folders[n], 0 if first else half)

        streams = lambda: {n: read_extract_stream(spark, folders[n], n, files_per_batch=1) for n in names}
        return wave, streams, f"{work}/state"
    return make


def _run_twice(wave, start):
    wave(True)
    start().awaitTermination()
    wave(False)
    start().awaitTermination()


def test_yearly_trends_stream(spark, sf001, feed):
    wave, streams, state = feed(["patent_grants"])
    _run_twice(wave, lambda: streaming.start_yearly_trends(spark, streams()["patent_grants"], state))
    from grantscope.plans import queries as q
    expected = q.yearly_trends(CleanTables(Extracts(spark, sf001))).toPandas()
    assert_same(streaming.read_yearly_trends(spark, state), expected)


def test_inventor_links_stream(spark, sf001, feed):
    wave, streams, state = feed(["inventor_mentions"])
    clean = CleanTables(Extracts(spark, sf001))
    _run_twice(wave, lambda: streaming.start_inventor_links(
        spark, streams()["inventor_mentions"], clean.kept_patent_ids, state))
    assert_same(streaming.read_inventor_links(spark, state), clean.patent_inventors.toPandas())


def test_patents_upsert(spark, sf001, feed):
    names = ["patent_grants", "patent_abstracts", "patent_applications"]
    wave, streams, state = feed(names)

    def start():
        s = streams()
        return streaming.start_patents_upsert(spark, s["patent_grants"], s["patent_abstracts"],
                                              s["patent_applications"], state)
    _run_twice(wave, start)
    got = streaming.read_patents(spark, state)
    assert got.count() == got.select("patent_id").distinct().count()
    assert_same(got, CleanTables(Extracts(spark, sf001)).patents.toPandas())


def test_patents_upsert_takes_extracts_one_after_another(spark, sf001, feed):
    names = ["patent_grants", "patent_abstracts", "patent_applications"]
    wave, streams, state = feed(names)
    wave(True)
    wave(False)
    for arrived in range(1, len(names) + 1):
        s = streams()
        lines = [s[n] if i < arrived else s[n].where("false") for i, n in enumerate(names)]
        streaming.start_patents_upsert(spark, *lines, f"{state}-{arrived}").awaitTermination()
        stored = streaming.read_patents(spark, f"{state}-{arrived}")
        clean = CleanTables(Extracts(spark, sf001)).patents
        assert stored.count() == clean.count()
        assert stored.where("abstract IS NOT NULL").isEmpty() == (arrived < 2)


def test_incremental_warehouse_load(spark, sf001, feed):
    from grantscope.schemas import EXTRACT_NAMES, WAREHOUSE
    from grantscope.streaming import warehouse_load

    wave, streams, state = feed(list(EXTRACT_NAMES))
    clean = CleanTables(Extracts(spark, sf001))
    wave(True)
    warehouse_load.start_warehouse_load(spark, streams(), state).awaitTermination()
    early_rows = {}
    for name in WAREHOUSE:
        early = warehouse_load.read_table(spark, state, name)
        # Rows written while input is still arriving are already final.
        assert early.exceptAll(clean.table(name)).isEmpty(), name
        early_rows[name] = early.count()
    assert early_rows["patents"] > 0 and early_rows["patent_inventors"] > 0
    wave(False)
    warehouse_load.start_warehouse_load(spark, streams(), state).awaitTermination()
    partial = {t: warehouse_load.read_table(spark, state, t).count() for t in WAREHOUSE}
    warehouse_load.finish_warehouse_load(spark, state)
    for name in WAREHOUSE:
        got = warehouse_load.read_table(spark, state, name)
        assert partial[name] <= got.count()
        assert_same(got, clean.table(name).toPandas())
    links = warehouse_load.read_table(spark, state, "patent_inventors")
    assert links.join(warehouse_load.read_table(spark, state, "inventors"), "inventor_id", "left_anti").isEmpty()


def test_a_small_load_batch_runs_few_tasks_whatever_the_shuffle_partitions(spark, feed):
    from grantscope.schemas import EXTRACT_NAMES
    from grantscope.streaming import warehouse_load

    wave, streams, state = feed(list(EXTRACT_NAMES))
    wave(True)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100")
    try:
        query = warehouse_load.start_warehouse_load(spark, streams(), state)
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    stages = {s for job in jobs if job for s in job.stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert 0 < tasks < 1500


def _forget_last_commit(state):
    commits = f"{state}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    return last


def test_replayed_batches_change_nothing(spark, sf001, feed):
    wave, streams, state = feed(["patent_grants", "patent_abstracts", "patent_applications"])
    wave(True)
    wave(False)

    def start_both():
        s = streams()
        streaming.start_patents_upsert(spark, s["patent_grants"], s["patent_abstracts"],
                                       s["patent_applications"], f"{state}/patents").awaitTermination()
        streaming.start_yearly_trends(spark, s["patent_grants"], f"{state}/yearly").awaitTermination()

    start_both()
    patents_before = streaming.read_patents(spark, f"{state}/patents").collect()
    yearly_before = streaming.read_yearly_trends(spark, f"{state}/yearly").collect()
    # As if the process died after the sinks wrote but before Spark recorded the batches.
    replayed = {name: _forget_last_commit(f"{state}/{name}") for name in ("patents", "yearly")}
    start_both()
    for name, batch in replayed.items():
        assert os.path.exists(f"{state}/{name}/checkpoint/commits/{batch}")
    assert sorted(streaming.read_patents(spark, f"{state}/patents").collect(), key=str) == sorted(
        patents_before, key=str)
    assert streaming.read_yearly_trends(spark, f"{state}/yearly").collect() == yearly_before


def test_a_larger_table_is_merged_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(merged_table, "MERGE_BYTES", 4 << 10)
    table = MergedTable(spark, scratch, "id", "id long, a string, b string")
    table.add(spark.range(5000).selectExpr("id", "sha2(string(id), 256) AS a", "string(null) AS b"), 0)
    table.add(spark.range(10).selectExpr("id", "string(null) AS a", "'b' AS b"), 1)
    merged = table.read()
    assert merged.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert merged.count() == 5000 and merged.where("a IS NOT NULL AND b = 'b'").count() == 10


def test_a_small_batch_leaves_stored_rows_alone(spark, scratch):
    table = MergedTable(spark, scratch, "id", "id long, a string, b string")
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    add = lambda rows, batch: table.add(spark.createDataFrame(rows, "id long, a string, b string"), batch)
    add([(i, f"{i * 7919:x}" * 20, None) for i in range(5000)], 0)
    for batch in range(1, 6):
        before = files()
        add([(batch, None, "b"), (10_000 + batch, "new", None)], batch)
        assert before.items() <= files().items()
    assert [p.name for p in Path(f"{scratch}/bases").iterdir()] == ["0"]
    add([(5, None, "b"), (10_005, "new", None)], 5)
    rows = {r.id: (r.a, r.b) for r in table.read().collect()}
    assert len(rows) == 5005 and rows[10_005] == ("new", None) and rows[5] == (f"{5 * 7919:x}" * 20, "b")
    add([(i, None, f"{i * 104729:x}" * 20) for i in range(6, 5000)], 6)
    assert sorted(p.name for p in Path(f"{scratch}/bases").iterdir()) == ["0", "6"]
    assert {r.id: r.a for r in table.read().collect()} == {i: a for i, (a, _) in rows.items()}
