"""Command line: run one job over a folder of tables.

    python -m loanlens list
    python -m loanlens run compliance_breaches --tables /data/landing --out /data/out/breaches
    python -m loanlens run portfolio_risk_report --tables /data/landing --show 20

``--out`` writes the result as Parquet (overwriting); ``--show`` prints rows.
Without ``--master`` the session keeps the master its launcher set, so the
same command runs under spark-submit on a cluster; set
``spark.checkpoint.dir`` to shared storage there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from loanlens.plans import budget, daily, documents, flagging, governance, ingest, metrics, monitoring
from loanlens.plans import quality, streams, underwriting

PLAN_MODULES = (underwriting, flagging, ingest, quality, governance, metrics, monitoring, budget,
                documents, streams, daily)


def jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    out = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (sig.return_annotation in ("DataFrame", DataFrame)
                    and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try: python -m loanlens list", file=sys.stderr)
        return 2
    from loanlens.session import build_session
    spark = build_session(args.master, f"loanlens-{args.job}", shuffle_partitions=None)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count(), "rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
