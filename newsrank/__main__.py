"""Command-line runner: ``python -m newsrank JOB TABLES_DIR --out PATH``.

Runs one job of ``newsrank.jobs`` over a folder of Parquet tables and
writes its result.  ``--segments FOLDER --mode MODE`` runs the daily top
names over a folder of raw segment files instead.  This module is an
application around the library: it creates the SparkSession, the library
functions never do.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from newsrank import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name != "load_into"
    )


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m newsrank", description=__doc__.split("\n\n")[0])
    p.add_argument("job", nargs="?", help="job name, or 'list'")
    p.add_argument("tables", nargs="?", help="folder holding gkg.parquet, gkg_segments.parquet, sources.parquet")
    p.add_argument("--segments", help="folder of *.gkg.csv segment files (runs the file-reading job)")
    p.add_argument("--mode", default="strip", choices=["strip", "head", "tokens", "strict"])
    p.add_argument("--k", type=int, help="ranks to keep (default: what the job keeps)")
    p.add_argument("--marker", help="leave out names that hold this text")
    p.add_argument("--quote", help="quote character of the segment files; '' reads them without quote rules")
    p.add_argument("--out", help="output path; without it the first rows are shown")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "text"])
    p.add_argument("--checkpoint-dir", help="shared folder for spark.checkpoint.dir when the session has none")
    return p.parse_args(argv)


def given(args: argparse.Namespace, job) -> dict:
    """The options that were given and that the job takes."""
    options = {name: getattr(args, name) for name in ("k", "marker", "quote")}
    return {n: v for n, v in options.items() if v is not None and n in inspect.signature(job).parameters}


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.job == "list" or not (args.job or args.segments):
        print("\n".join(job_names()))
        return 0
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"newsrank-{args.job or 'segments'}")
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.segments:
        from newsrank.plans.files import top_names_from_files

        df = top_names_from_files(spark, args.segments, args.mode, **given(args, top_names_from_files))
    else:
        fn = getattr(jobs, args.job, None)
        if fn is None or args.job not in job_names():
            print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
            return 2
        df = fn(spark, args.tables, **given(args, fn))
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
