"""Command line: run one job over a folder of logs.

    python -m shiftwatch list
    python -m shiftwatch run cancel_rate_by_booking_lead_time /data/logs --show 20
    python -m shiftwatch run marketplace_health /data/logs --out /data/reports/health

``--master`` sets the Spark master for local runs; on a cluster submit with
``spark-submit -m shiftwatch ...`` and leave it unset.
"""

from __future__ import annotations

import argparse
import inspect

from shiftwatch import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftwatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding shift_log, booking_log, cancel_log and shift_extract")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return

    from shiftwatch.session import build_session

    spark = build_session(f"shiftwatch-{args.job}", master=args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
