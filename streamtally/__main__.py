"""Run a named job over a folder of tables: ``python -m streamtally <job> <folder> [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet.  ``python -m streamtally --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from streamtally.plans import feed_jobs, popularity_jobs, series_jobs, stream_jobs, word_jobs
from streamtally.session import build_session


def named_jobs() -> dict:
    """Every named job; the streaming form wins where a job has both forms."""
    jobs = {}
    for module in (popularity_jobs, word_jobs, feed_jobs, series_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and required == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one named job."""
    parser = argparse.ArgumentParser(prog="python -m streamtally", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist yet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
