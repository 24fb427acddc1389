"""List the predefined queries, or run one: ``python -m varve.queries daily_sales --data <dir>``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from varve import queries
from varve.session import start_session


def discover_queries() -> dict[str, Callable]:
    """Return this package's public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Show a query's first rows, or write the full result to a new directory as Parquet."""
    registry = discover_queries()
    parser = ArgumentParser(prog="python -m varve.queries", description=__doc__)
    parser.add_argument("query", nargs="?", choices=registry, metavar="query")
    parser.add_argument(
        "--data", help="the folder with the snapshot and the archived feed"
    )
    parser.add_argument("--out", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    args = parser.parse_args(argv)
    if not args.query:
        print(
            "\n".join(f"{name:30}{registry[name].__doc__}" for name in sorted(registry))
        )
        return
    if not args.data:
        parser.error("a query needs --data")
    result_df = registry[args.query](start_session(args.master), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
