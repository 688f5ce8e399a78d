"""Command-line entry point for scheduled runs.

    spark-submit --py-files tagloom.zip tagloom/cli.py daily_tag_profile --tables /warehouse/tables --run-date 2026-03-15
    python -m tagloom.cli daily_activation_load --tables DIR --store DIR    # run date defaults to yesterday (UTC)
    python -m tagloom.cli trailing_tag_profile --tables catalog:warehouse --param lookback_days=7

Every job of ``tagloom.plans`` and ``tagloom.streaming`` can be run. Its result is written
as Parquet to ``--output`` when given, otherwise its row count is printed. ``--run-date`` and
``--store`` fill the parameters of that name; others are passed as ``--param name=value``, with
the value read by the type of the parameter's default.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable

PACKAGES = ("tagloom.plans", "tagloom.streaming")


def jobs() -> dict[str, Callable]:
    """All public functions of the job packages that take a session and a tables folder first."""
    found = {}
    for package in PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__, f"{package}."):
            for name, function in inspect.getmembers(importlib.import_module(module.name), inspect.isfunction):
                takes = list(inspect.signature(function).parameters.values())
                own = function.__module__ == module.name and not name.startswith("_")
                optional = all(p.default is not p.empty for p in takes[2:])
                if own and [p.name for p in takes[:2]] == ["spark", "tables_dir"] and optional:
                    found[name] = function
    return found


def typed(function: Callable, name: str, text: str) -> object:
    """A parameter's value from text: a number where its default is one, a tuple from comma-separated text, options from JSON."""
    parameters = inspect.signature(function).parameters
    if name not in parameters:
        raise SystemExit(f"{function.__name__} has no parameter {name}")
    default, hint = parameters[name].default, str(parameters[name].annotation)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    if isinstance(default, (int, float)):
        return type(default)(text)
    if hint.startswith("dict"):
        return json.loads(text)
    return int(text) if hint.startswith("int") else text


def yesterday() -> str:
    return (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tagloom", description="Run one tagloom job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--tables", required=True, help="folder holding the source tables, or catalog:<database>")
    parser.add_argument("--store", default=None, help="folder of the lasting store that the job writes to")
    parser.add_argument("--run-date", default=None, help="yyyy-MM-dd; defaults to yesterday for dated jobs")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    from tagloom.session import build_session

    job = known[args.job]
    params = {name: typed(job, name, text) for name, text in (p.split("=", 1) for p in args.param)}
    if args.store:
        params["store"] = typed(job, "store", args.store)
    if "run_date" in inspect.signature(job).parameters:
        params["run_date"] = args.run_date or yesterday()
    spark = build_session(f"tagloom-{args.job}")
    result = job(spark, args.tables, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
