"""Run one job from the command line and write its result.

    spark-submit --py-files tidewire.zip -m tidewire JOB DATA_DIR OUTPUT [--format parquet|csv]
    python -m tidewire --list

``JOB`` is a function name of a module in ``tidewire.plans`` (for example
``stage_load.stage_load_news_tables``); every job takes the session and the data folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tidewire.plans as plans_pkg
from tidewire.session import build_session


def jobs() -> dict[str, object]:
    """Every public job function of the plans modules, named ``module.function``."""
    found = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"tidewire.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="tidewire", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not (args.data_dir and args.output):
        parser.error(f"give a job from --list, a data folder and an output path (got {args.job!r})")
    spark = build_session(f"tidewire {args.job}")
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
