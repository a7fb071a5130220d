"""Command line: run one named query over a folder of tables.

    python -m larder price_changes /data/tables --show 20
    spark-submit --py-files larder.zip larder/__main__.py latest_price /data/tables --output /data/out/latest

The query name is any public function of ``larder.plans.feed_queries``,
``price_queries`` or ``store_queries`` that takes ``(spark, tables_dir)``.
With ``--output`` the result is written as Parquet (refusing an existing
path); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from larder.plans import feed_queries, price_queries, store_queries

MODULES = (feed_queries, price_queries, store_queries)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and not name.isupper():
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="name of the query to run")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    args = parser.parse_args(argv)

    from larder.session import build_session

    spark = build_session(args.master)
    result = find_query(args.query)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
