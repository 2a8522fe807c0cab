"""Run one job from the command line and store its result.

    python -m revload <job> <input-folder> <output-path> [--as-of yyyy-MM-dd]
                      [--format parquet] [--master local[8]]
    python -m revload --list

The input folder holds the raw tables as ``<name>.parquet``; the result is
written to the output path with the chosen format (overwritten).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revload import jobs
from revload.session import build_session


def available_jobs() -> dict[str, str]:
    """Job name -> first line of its description."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name == "as_of":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revload", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, doc in sorted(available_jobs().items()):
            print(f"{name:40s} {doc}")
        return 0
    args = parser.parse_args(argv)
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"revload-{args.job}", master=args.master)
    if args.as_of:
        spark.conf.set(jobs.AS_OF_CONF, args.as_of)
    result = getattr(jobs, args.job)(spark, args.input)
    result.write.format(args.format).mode("overwrite").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
