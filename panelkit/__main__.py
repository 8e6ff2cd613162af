"""Run one job from the command line and print its first rows.

    python -m panelkit JOB FOLDER [--show N] [--param NAME=VALUE ...]

JOB is a job name such as ``panel_smoke_report`` or ``kpi_summary``;
FOLDER holds the Parquet tables.  ``--param`` values are parsed as an int,
a comma-separated list (``regions=A,B``; ``regions=`` gives an empty list)
or text.  Under ``spark-submit`` the session takes the submitted settings.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = [
    "panelkit.plans.cases",
    "panelkit.plans.panel",
    "panelkit.plans.quality",
    "panelkit.plans.catalog",
    "panelkit.plans.observations",
    "panelkit.plans.trends",
    "panelkit.plans.population",
    "panelkit.plans.profiles",
    "panelkit.plans.releases",
    "panelkit.plans.ingest",
    "panelkit.plans.loading",
    "panelkit.plans.upsert",
    "panelkit.streaming.cases",
    "panelkit.streaming.observations",
]

LIST_PARAMS = {"regions", "income_groups", "countries", "sexes", "names", "series"}


def find_job(name: str):
    for module_name in MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job named {name!r}")


def parse_value(name: str, text: str):
    if name in LIST_PARAMS:
        return [v for v in text.split(",") if v]
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m panelkit", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = parse_value(key, value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"panelkit {args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.folder, **params)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
