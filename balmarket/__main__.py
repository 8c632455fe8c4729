"""Command line: build the combined report, or land export files.

Examples::

    python -m balmarket report --tables /data/lines --out /data/reports --start 2025-01 --end 2025-03
    python -m balmarket report --exports /data/exports --out /data/reports --start 2025-01 --end 2025-03
    python -m balmarket land --exports /data/exports --out /data/lines
    python -m balmarket land --typed --exports /data/exports --out /data/landing
    python -m balmarket deliver --exports /data/exports --location /data/landing_table
    python -m balmarket run file_summary --tables /data/lines --out /data/profiles/file_summary
    python -m balmarket upsert --tables /data/lines --location /data/report_table --month 2025-03

``--tables`` names a folder with ``reserve_rows.parquet`` and
``energy_rows.parquet``; ``--exports`` a folder of tab-separated export files.
"""

from __future__ import annotations

import argparse
import posixpath
import sys

from balmarket.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="balmarket")
    sub = p.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the combined hourly and daily report")
    src = rep.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of raw line tables (Parquet)")
    src.add_argument("--exports", help="folder of tab-separated export files")
    rep.add_argument("--out", required=True, help="folder that receives the run-stamped report")
    rep.add_argument("--start", help="first month, yyyy-MM")
    rep.add_argument("--end", help="last month, yyyy-MM")
    rep.add_argument(
        "--datasets", default="reserves,energy", help="comma-separated subset of reserves,energy"
    )
    rep.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="output format")
    rep.add_argument("--labels", action="store_true", help="head measure columns with display labels")
    land = sub.add_parser("land", help="land export files as raw line tables, or typed tables with --typed")
    land.add_argument("--exports", required=True)
    land.add_argument("--out", required=True)
    land.add_argument(
        "--typed",
        action="store_true",
        help="write the typed landing tables, partitioned by month and file (a file that is landed again is replaced)",
    )
    dev = sub.add_parser("deliver", help="land export files in one typed table; a file that comes again replaces itself")
    dev.add_argument("--exports", required=True)
    dev.add_argument("--location", required=True, help="folder of the landing table")
    run = sub.add_parser("run", help="write the result table of one named job")
    run.add_argument("job", help="job name, see balmarket.plans.catalog")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--start", help="first month, yyyy-MM (jobs over a month range)")
    run.add_argument("--end", help="last month, yyyy-MM")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    ups = sub.add_parser("upsert", help="refresh months of the stored hourly report")
    ups.add_argument("--tables", required=True)
    ups.add_argument("--location", required=True, help="folder of the stored report table")
    ups.add_argument("--month", action="append", help="yyyy-MM; repeat for several; omit for all months")
    for s in (rep, land, dev, run, ups):
        s.add_argument("--master", help="Spark master, e.g. local[8]; default: the platform's")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("balmarket", master=args.master)
    if args.command == "run":
        from balmarket.plans.catalog import JOBS, MONTH_RANGE_JOBS

        if args.job not in JOBS:
            raise SystemExit(f"unknown job {args.job!r}; known: {', '.join(sorted(JOBS))}")
        params = {}
        if args.job in MONTH_RANGE_JOBS and args.start and args.end:
            params = {"start_month": args.start, "end_month": args.end}
        JOBS[args.job](spark, args.tables, **params).write.mode("errorifexists").format(args.format).option(
            "header", True
        ).save(args.out)
        print(args.out)
        return 0
    if args.command == "upsert":
        from balmarket.plans import upsert
        from balmarket.sources.tables import energy_rows, reserve_rows

        table = upsert.open_report_table(spark, args.location)
        res, ene = reserve_rows(spark, args.tables), energy_rows(spark, args.tables)
        if args.month:
            for month in args.month:
                upsert.upsert_month(spark, table, res, ene, month)
        else:
            upsert.backfill(spark, table, res, ene)
        print(args.location)
        return 0
    if args.command == "land" and args.typed:
        from balmarket.operators.landing import energy_landing, reserves_landing
        from balmarket.sinks.report import write_landing
        from balmarket.sources import tsv

        write_landing(
            reserves_landing(tsv.read_reserve_files(spark, args.exports)),
            posixpath.join(args.out, "reserves_landing"),
            mode="overwrite",
        )
        write_landing(
            energy_landing(tsv.read_energy_files(spark, args.exports)),
            posixpath.join(args.out, "energy_landing"),
            mode="overwrite",
        )
        return 0
    if args.command == "land":
        from balmarket.sources import tsv

        for name, rows in (
            ("reserve_rows", tsv.read_reserve_files(spark, args.exports)),
            ("energy_rows", tsv.read_energy_files(spark, args.exports)),
        ):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "file_name"
            ).parquet(posixpath.join(args.out, f"{name}.parquet"))
        return 0
    if args.command == "deliver":
        from balmarket.sinks.landing import deliver, files_without_lines
        from balmarket.sources import tsv

        deliver(spark, tsv.export_files(spark, args.exports)[0], args.location)
        files_without_lines(spark, args.location).show(truncate=False)
        return 0
    from balmarket.plans.report_job import run_report, run_report_from_exports
    from balmarket.sources.tables import energy_rows, reserve_rows

    datasets = tuple(d.strip() for d in args.datasets.split(",") if d.strip())
    if args.exports:
        run = run_report_from_exports(
            spark, args.exports, args.out, args.start, args.end, datasets,
            fmt=args.format, display_labels=args.labels,
        )
    else:
        res = reserve_rows(spark, args.tables)
        ene = energy_rows(spark, args.tables)
        if "reserves" not in datasets:
            res = res.limit(0)
        if "energy" not in datasets:
            ene = ene.limit(0)
        run = run_report(
            spark, res, ene, args.out, args.start, args.end, fmt=args.format, display_labels=args.labels
        )
    print(run if run else "no data for the chosen period; nothing written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
