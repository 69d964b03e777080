"""Run one job over a folder of tables and write its result as Parquet.

    python -m keytally <job> <base_dir> <output_dir>
    spark-submit --py-files keytally.zip keytally/__main__.py <job> <base_dir> <output_dir>

``<job>`` is the name of a function in ``keytally.plans`` (for example
``window_summary`` or ``consumer_lag``).
"""

from __future__ import annotations

import sys

from keytally.plans import archive, delivery, feed, generate, records, streams, summaries
from keytally.session import build_session

MODULES = [records, summaries, archive, delivery, feed, generate, streams]


def job_names() -> list[str]:
    """Every job: a public function of a plans module taking (spark, base_dir)."""
    import inspect
    names = set()
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
                    and len(inspect.signature(fn).parameters) == 2):
                names.add(name)
    return sorted(names)


def find_job(name: str):
    if name in job_names():
        for module in MODULES:
            job = getattr(module, name, None)
            if callable(job):
                return job
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit(__doc__)
    name, base_dir, output = argv
    job = find_job(name)
    spark = build_session()
    job(spark, base_dir).write.mode("errorifexists").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
