"""Command line: list the jobs, or run one over a folder of tables.

    python -m opsframe list
    python -m opsframe run sales.customer_sales_totals /data/warehouse --show 20
    python -m opsframe run history.temporal_build /data/warehouse --out /data/out/versions

Jobs are the public functions of ``opsframe.plans`` modules that take ``(spark, base_dir)``;
their other parameters keep their defaults. ``--master`` and ``--partitions`` set the session.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import opsframe.plans


def jobs() -> dict[str, object]:
    found = {}
    for info in pkgutil.iter_modules(opsframe.plans.__path__):
        module = importlib.import_module(f"opsframe.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="opsframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="where to run; by default as spark-submit or its settings say")
    run.add_argument("--partitions", type=int, help="number of shuffle partitions")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m opsframe list'")
    from opsframe.session import build_session

    spark = build_session(master=args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.base_dir)
    df = result[0] if isinstance(result, tuple) else result
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
