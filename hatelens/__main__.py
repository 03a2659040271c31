"""Run one job from the command line.

    python -m hatelens JOB DATA_DIR [--master local[8]] [--checkpoint-dir DIR] [--job-dir DIR] [--out PATH] [--show N]

``JOB`` is the name of a job function in ``hatelens.plans`` or
``hatelens.streaming`` (for example ``clean_corpus_text`` or
``running_label_totals``); ``DATA_DIR`` holds the input tables. The result is
written as Parquet to ``--out`` (a path that must not exist yet) or shown.

Saved models are found again by later runs with the same ``--checkpoint-dir``. A stream job keeps
its output and progress in ``--job-dir``; run again with the same folder, it continues there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from hatelens.session import build_session

JOB_MODULES = [
    "hatelens.plans.corpus", "hatelens.plans.dictionaries", "hatelens.plans.text", "hatelens.plans.features",
    "hatelens.plans.evaluation", "hatelens.plans.models", "hatelens.plans.records", "hatelens.plans.imports", "hatelens.plans.scoring",
    "hatelens.streaming.records", "hatelens.streaming.incidents", "hatelens.streaming.chat",
]


def find_job(name: str):
    """The job function called ``name``: public, defined in a job module, taking (spark, data_dir)."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if (inspect.isfunction(fn) and fn.__module__ == module_name and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hatelens", description="Run one hatelens job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--job-dir", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    options = {"out_dir": args.job_dir} if args.job_dir else {}
    if not set(options) <= set(inspect.signature(job).parameters):
        parser.error(f"{args.job} keeps nothing in a job folder")
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
