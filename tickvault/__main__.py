"""Command line: run a report, the weekly publish or archive compaction.

    python -m tickvault report NAME TABLES_DIR OUT_DIR [--format parquet]
    python -m tickvault publish ARCHIVE_DIR STORE_DIR INDEX_DIR
    python -m tickvault compact ARCHIVE_DIR OUT_DIR
    python -m tickvault list

``report`` writes any report of ``tickvault.plans.reports`` over a folder of
tables to ``OUT_DIR``. Spark settings come from ``spark-submit`` or
``--conf key=value``; set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import replace

from tickvault.plans import reports
from tickvault.plans.maintenance import compact_archive
from tickvault.plans.publish import publish_metrics
from tickvault.session import build_session
from tickvault.sinks.changelog import fold_changelog
from tickvault.sinks.files import CONSOLE_ROWS
from tickvault.sources import bar_topic, read_archive, trade_topic
from tickvault.streaming.backlog import BacklogTargets, ingest_backlog
from tickvault.streaming.ingest import SinkFailure, TickIngestTargets, await_all, start_concurrent_ingest


def report_names() -> list[str]:
    """Reports callable as ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickvault", description=__doc__.splitlines()[0])
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="write one report")
    report.add_argument("name")
    report.add_argument("tables_dir")
    report.add_argument("out_dir")
    report.add_argument("--format", default="parquet")
    publish = commands.add_parser("publish", help="weekly metrics publish over the JSON archive")
    publish.add_argument("archive_dir")
    publish.add_argument("store_dir")
    publish.add_argument("index_dir", help="folder, or the index's name for a search connector")
    publish.add_argument("--index-format", default="parquet")
    publish.add_argument("--index-option", action="append", default=[], help="connector setting key=value")
    publish.add_argument("--table-format", help="connector of a keyed database table to write as well")
    publish.add_argument("--table-option", action="append", default=[], help="connector setting key=value")
    ingest = commands.add_parser("ingest", help="archive bars and index trades as they arrive")
    ingest.add_argument("--from", dest="start", choices=["latest", "earliest"], default="latest")
    ingest.add_argument("--console-rows", type=int, default=CONSOLE_ROWS, help="rows of each batch of trades to print")
    ingest.add_argument("--until-now", action="store_true", help="stop when what is there has been read")
    backlog = commands.add_parser("backlog", help="work off all that both topics hold, in batches of limited size")
    backlog.add_argument("batch_messages", type=int, help="most messages in a batch")
    for command in (ingest, backlog):
        command.add_argument("location", help="Kafka servers, or a folder with --kind folder that holds the topics' folders")
        command.add_argument("archive_dir")
        command.add_argument("index_dir")
        command.add_argument("checkpoint_dir")
        command.add_argument("--kind", choices=["kafka", "folder"], default="kafka")
        command.add_argument("--bars", default="bars", help="name of the bar topic")
        command.add_argument("--trades", default="trades", help="name of the trade topic")
        command.add_argument("--reader-option", action="append", default=[], help="Kafka reader setting key=value")
    compact = commands.add_parser("compact", help="rewrite the JSON archive as dated Parquet")
    compact.add_argument("archive_dir")
    compact.add_argument("out_dir")
    fold = commands.add_parser("fold", help="gather a live table's changes, so that reading it takes less time")
    fold.add_argument("changelog_dir")
    fold.add_argument("key", nargs="+", help="columns that name a row")
    commands.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    settings = lambda items: dict(item.split("=", 1) for item in items)
    conf = settings(args.conf)
    spark = build_session(f"tickvault-{args.command}", conf=conf)
    if args.command == "report":
        if args.name not in report_names():
            parser.error(f"unknown report {args.name!r}; see 'list'")
        df = getattr(reports, args.name)(spark, args.tables_dir)
        df.write.mode("errorifexists").format(args.format).save(args.out_dir)
    elif args.command == "publish":
        publish_metrics(
            spark,
            read_archive(spark, args.archive_dir),
            args.store_dir,
            args.index_dir,
            index_format=args.index_format,
            index_options=settings(args.index_option),
            table_format=args.table_format,
            table_options=settings(args.table_option),
        )
    elif args.command in ("ingest", "backlog"):
        place = lambda topic: args.location if args.kind == "kafka" else f"{args.location.rstrip('/')}/{topic}"
        bars, trades = (
            replace(make(args.kind, place(name), name), options=settings(args.reader_option))
            for make, name in ((bar_topic, args.bars), (trade_topic, args.trades))
        )
        if args.command == "backlog":
            ingest_backlog(spark, bars, trades, BacklogTargets(args.archive_dir, args.index_dir, args.checkpoint_dir), args.batch_messages)
            return 0
        bars, trades = (replace(topic, starting_offsets=args.start) for topic in (bars, trades))
        checkpoint = args.checkpoint_dir.rstrip("/")
        targets = TickIngestTargets(args.index_dir, f"{checkpoint}/trades", f"{checkpoint}/console", args.console_rows)
        try:
            queries = start_concurrent_ingest(
                spark, bars, args.archive_dir, f"{checkpoint}/bars", trades, targets, available_now=args.until_now
            )
        except SinkFailure as failure:
            print(f"not everything could start: {failure}", file=sys.stderr)
            await_all(failure.running)
            return 1
        await_all(queries)
    elif args.command == "compact":
        compact_archive(read_archive(spark, args.archive_dir), args.out_dir)
    elif args.command == "fold":
        fold_changelog(spark, args.changelog_dir, args.key)
    return 0


if __name__ == "__main__":
    sys.exit(main())
