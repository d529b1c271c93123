"""Command line: load a cohort into a layout, or run the analysis reports.

    python -m kinvar load --source TABLES --store OUT [--layout wide|split|normalized] [--no-genos]
    python -m kinvar load --manifest manifest.tsv --files 'ped=GLOB' ... --store OUT
    python -m kinvar reports --store STORE --reports OUT/reports --exports OUT/exports
    python -m kinvar refresh --store STORE --reports OUT/reports --exports OUT/exports
    python -m kinvar query NAME --source TABLES_OR_STORE [--show N]
    python -m kinvar sql 'SELECT ... FROM vars JOIN family USING (pid)' --store STORE [--show N]

``TABLES`` is a folder of landed line tables (``<table>.parquet``).  With
``--manifest`` the cohort is read from its TSV files instead; ``--files`` gives one
``kind=glob`` per file kind (ped, gado, genes, vars, comphet).
"""

from __future__ import annotations

import argparse
import sys

from kinvar import jobs
from kinvar.plans import layouts, reports
from kinvar.plans.stored import open_store
from kinvar.session import build_session
from kinvar.sources.lines import LineTables
from kinvar.sources.tsv import read_cohort_files


def _lines(spark, args) -> LineTables:
    if args.manifest:
        globs = dict(item.split("=", 1) for item in args.files)
        return read_cohort_files(spark, args.manifest, globs)
    return LineTables.read_parquet(spark, args.source)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kinvar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="load a cohort into a layout")
    load.add_argument("--source", help="folder of landed line tables")
    load.add_argument("--manifest", help="manifest TSV, to read the cohort's TSV files")
    load.add_argument("--files", nargs="*", default=[], help="kind=glob per file kind")
    load.add_argument("--store", required=True)
    load.add_argument("--layout", default=layouts.WIDE, choices=sorted(layouts.LAYOUTS))
    load.add_argument("--no-genos", action="store_true", help="skip the genotype table")

    for name in ("reports", "refresh"):
        cmd = sub.add_parser(name, help=f"{name} the analysis reports of a wide store")
        cmd.add_argument("--store", required=True)
        cmd.add_argument("--reports", required=True, help="folder of typed, versioned report rows")
        cmd.add_argument("--exports", required=True, help="folder of TSV exports")

    query = sub.add_parser("query", help="run one job and show its rows")
    query.add_argument("name")
    query.add_argument("--source", required=True)
    query.add_argument("--show", type=int, default=20)

    sql = sub.add_parser("sql", help="run a statement over the tables of a store and show its rows")
    sql.add_argument("statement")
    sql.add_argument("--store", required=True)
    sql.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "load":
        if not (args.source or args.manifest):
            parser.error("load needs --source or --manifest")
        counts = layouts.load(spark, _lines(spark, args), args.store, args.layout, not args.no_genos)
        counts.show(truncate=False)
    elif args.command == "reports":
        reports.analysis_reports(spark, args.store, args.reports, args.exports).show(truncate=False)
    elif args.command == "refresh":
        reports.refresh_reports(spark, args.store, args.reports, args.exports).show(truncate=False)
    elif args.command == "sql":
        open_store(spark, args.store).sql(args.statement).show(args.show, truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job: {args.name}")
        job(spark, args.source).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
