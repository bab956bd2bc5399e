import os
import subprocess
import sys

from grantscope.__main__ import available_jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_catalog_lists_jobs():
    jobs = available_jobs()
    assert "top_inventors" in jobs and "clean_patents" in jobs and "clean_tables" not in jobs


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    done = subprocess.run([sys.executable, "-m", "grantscope", "top_countries", sf001, "--out", out],
                          capture_output=True, text=True, timeout=600, cwd=ROOT)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == 20


def test_forget_drop_rebuilds_plans(spark, sf001):
    from grantscope import jobs

    first = jobs.clean_tables(spark, sf001)
    assert jobs.clean_tables(spark, sf001 + "/") is first
    jobs.forget_drop(spark, sf001)
    assert jobs.clean_tables(spark, sf001) is not first
