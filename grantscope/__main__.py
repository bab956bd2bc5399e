"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m grantscope top_inventors /data/extracts --out /data/results/top_inventors
    python -m grantscope --list

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (or CSV with ``--format csv``), overwriting the folder.
Jobs that write tables or reports of their own do so in the folder that
``spark.checkpoint.dir`` names or, where it is unset, in ``--work-dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from grantscope import jobs


def available_jobs() -> dict[str, object]:
    names = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"] and name not in ("clean_tables", "forget_drop"):
            names[name] = fn
    return dict(sorted(names.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grantscope", description="Run a grantscope job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the extract Parquet files")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--work-dir", help="shared folder for what jobs write (default: OUT.work)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    catalog = available_jobs()
    if args.list:
        print("\n".join(catalog))
        return 0
    if args.job not in catalog or not args.source_dir:
        parser.error(f"give a job ({', '.join(catalog)}) and a source folder")

    from grantscope.session import build_session

    spark = build_session(app_name=f"grantscope-{args.job}")
    work_dir = args.work_dir or (args.out and args.out.rstrip("/") + ".work")
    if work_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(work_dir)
    result = catalog[args.job](spark, args.source_dir)
    if args.out and args.format == "csv":
        from grantscope.sources.text_files import write_csv

        write_csv(result, args.out, args.job)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
