"""Command line: run a streaming job or write a batch report.

Examples::

    python -m ledgerflow archive --source /lake/topics/BI-RECHARGE \\
        --archive /lake/bi/recharge --rejects /lake/rejects/recharge --checkpoint /ckpt/recharge
    python -m ledgerflow chain-log --source /lake/topics/BI_CHAIN_LOG --archive /lake/bi/chain_log \\
        --rejects /lake/rejects/chain_log --alerts /lake/topics/SYSTEM_CHAIN_GAS --checkpoint /ckpt/chain_log
    python -m ledgerflow strategy --grid /lake/topics/BI_GRID --hoarding /lake/topics/BI-HOARDING \\
        --log /lake/bi/strategy_log --state /lake/bi/strategy --rejects /lake/rejects/strategy --checkpoint /ckpt/strategy
    python -m ledgerflow profit --source /lake/topics/BI_PROFIT --alerts /lake/topics/SYSTEM_PROFIT_SLID \\
        --rejects /lake/rejects/profit --sums /lake/bi/profit_sums --late /lake/bi/profit_late --checkpoint /ckpt/profit
    python -m ledgerflow alarms --source /lake/topics/BI_PROFIT --alarms /lake/topics/SYSTEM_PROFIT_ALARM \\
        --rejects /lake/rejects/alarms --sums /lake/bi/alarm_sums --moments /lake/bi/alarm_moments --checkpoint /ckpt/alarms
    python -m ledgerflow landing --source /lake/topics/BI-RECHARGE --table /lake/raw/recharge \\
        --body-field radmon --checkpoint /ckpt/raw_recharge
    python -m ledgerflow report profit.sliding_profit --tables /lake/landed --out /lake/reports/sliding_profit

Streaming jobs drain what is available and stop, unless ``--every`` gives a
trigger interval to keep running. Files are Parquet unless ``--source-format`` or
``--target-format`` says otherwise, with options as ``--source-option name=value``.
A source that is no folder, such as a broker, has no ``--source``, and gives the
envelope by ``--source-column "value=CAST(value AS STRING)"`` and the like. With
``--broker-format`` and ``--broker-option``, alerts are sent there, and ``--alerts`` or
``--alarms`` is the folder that records what was sent.
The master and cluster settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib

from ledgerflow.session import build_session
from ledgerflow.sources.topics import Storage
from ledgerflow.streaming import alarms, jobs


def _trigger(args) -> jobs.Trigger:
    return jobs.Trigger(available_now=args.every is None, interval=args.every or "30 seconds")


def _storage(file_format: str, options: list[str], columns: list[str] | None = None) -> Storage:
    return Storage(file_format, *(dict(option.split("=", 1) for option in given or []) for given in (options, columns)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def job(name: str, *outputs: str):
        p = sub.add_parser(name)
        for o in outputs:
            p.add_argument(f"--{o}", required=o != "source")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--every", help="trigger interval, e.g. '30 seconds'; default: drain and stop")
        for end in ("source", "target"):
            p.add_argument(f"--{end}-format", default="parquet", help=f"file format of the {end}")
            p.add_argument(f"--{end}-option", action="append", default=[], metavar="NAME=VALUE", help=f"option of the {end} format; repeatable")
        p.add_argument("--source-column", action="append", default=[], metavar="NAME=SQL", help="envelope column of a source that is no folder; repeatable")
        if {"alerts", "alarms"} & set(outputs):
            p.add_argument("--broker-format", help="format of the target that messages are sent to")
            p.add_argument("--broker-option", action="append", default=[], metavar="NAME=VALUE", help="option of that format; repeatable")
        p.add_argument("--max-files", type=int, help="files per micro-batch, to pace a large backfill")
        return p

    job("archive", "source", "archive", "rejects")
    job("chain-log", "source", "archive", "rejects", "alerts")
    strategy = job("strategy", "log", "state", "rejects")
    strategy.add_argument("--grid")
    strategy.add_argument("--hoarding")
    profit = job("profit", "source", "alerts", "rejects", "sums", "late")
    profit.add_argument("--allowed-lateness", default="1 hour")
    job("profit-live", "source", "alerts", "rejects", "sums", "late")
    alarm = job("alarms", "source", "alarms", "rejects", "sums", "moments")
    alarm.add_argument("--threshold", type=float, default=3.0, help="standard deviations from an address's mean")
    alarm.add_argument("--allowed-lateness", default="1 hour")
    landing = job("landing", "source", "table")
    landing.add_argument("--body-field", help="store only the raw body in this field (e.g. radmon)")
    report = sub.add_parser("report", help="write a batch report: MODULE.FUNCTION of ledgerflow.plans")
    report.add_argument("name")
    report.add_argument("--tables", required=True, help="folder with one Parquet table per topic")
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app=f"ledgerflow-{args.command}")

    if args.command == "report":
        module, function = args.name.rsplit(".", 1)
        query = getattr(importlib.import_module(f"ledgerflow.plans.{module}"), function)
        query(spark, args.tables).write.parquet(args.out)
        return

    t = _trigger(args)
    common = {"max_files": args.max_files, "stored": _storage(args.source_format, args.source_option, args.source_column), "target": _storage(args.target_format, args.target_option)}
    if getattr(args, "broker_format", None):
        common["broker"] = _storage(args.broker_format, args.broker_option)
    if args.command == "alarms":
        if args.every:
            parser.error("alarms runs once; start it again for new messages")
        tables = alarms.AlarmTables(args.alarms, args.rejects, args.sums, args.moments)
        alarms.profit_alarm_job(spark, args.source, tables, args.checkpoint, args.threshold, args.allowed_lateness, **common)
        return
    if args.command == "archive":
        query = jobs.archive_job(spark, args.source, args.archive, args.rejects, args.checkpoint, t, **common)
    elif args.command == "chain-log":
        query = jobs.chain_log_job(spark, args.source, args.archive, args.rejects, args.alerts, args.checkpoint, t, **common)
    elif args.command == "strategy":
        sources = {k: v for k, v in (("grid", args.grid), ("hoarding", args.hoarding)) if v}
        if not sources:
            parser.error("strategy needs --grid and/or --hoarding")
        query = jobs.strategy_job(spark, sources, args.log, args.state, args.rejects, args.checkpoint, t, **common)
    elif args.command == "landing":
        query = jobs.landing_job(spark, args.source, args.table, args.checkpoint, args.body_field, t, **common)
    else:
        tables = jobs.ProfitTables(args.alerts, args.rejects, args.sums, args.late)
        if args.command == "profit":
            query = jobs.profit_job(spark, args.source, tables, args.checkpoint, t, args.allowed_lateness, **common)
        else:
            live = jobs.Trigger(available_now=False, interval=args.every or "10 seconds")
            query = jobs.profit_live_job(spark, args.source, tables, args.checkpoint, live, **common)
    query.awaitTermination()


if __name__ == "__main__":
    main()
