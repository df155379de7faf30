"""Run the lake's jobs from a shell or a scheduler. A failed job exits with status 1."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    ESTIMATE_YEAR,
    LITERACY_THRESHOLD,
    MESSAGES,
    RESULT_YEAR,
    STUDENTS,
)
from primerlake.errors import LakeError
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.enrichment import ExternalSource, build_enriched_indicator
from primerlake.jobs.follow import process_new_events
from primerlake.jobs.full_run import ingest_stream, run_all
from primerlake.jobs.gold import DATABASE, INDICATOR, build_gold
from primerlake.jobs.publication import merge_newest_publication
from primerlake.jobs.quarantine import release_and_rebuild, reprocess_quarantine
from primerlake.jobs.replay import replay_history, replay_table
from primerlake.jobs.silver import TABLE_BUILDERS, build_silver
from primerlake.plans.curated import CurationConfig
from primerlake.plans.students import QUALITY_RULES
from primerlake.queries.index import named_queries
from primerlake.reports.stored import REPORTS, daily_overview, run_report
from primerlake.session import build_session
from primerlake.sources.catalog import publish_table, register_views
from primerlake.sources.inventory import storage_report
from primerlake.sources.lake import Lake
from primerlake.sources.layout import AREAS
from primerlake.sources.tables import Source, parquet_manifest
from primerlake.streaming.dead_letters import (
    causes,
    dead_letter_log,
    error_detail,
    preview_dead_letters,
)
from primerlake.streaming.event_log import compact_events, import_events
from primerlake.streaming.inbox import read_message_stream
from primerlake.streaming.publisher import publish_year

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Named queries publish here by default, so they do not repoint the real table at a scratch lake.
SCRATCH_DATABASE = "scratch"


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_manifest(sources: str) -> dict[str, Source]:
    if sources.endswith(".json"):
        return {name: Source(**entry) for name, entry in _read_json(sources).items()}
    return parquet_manifest(sources)


def _load_external_sources(path: str) -> list[ExternalSource]:
    return [
        ExternalSource(name, **{**entry, "source": Source(**entry["source"])})
        for name, entry in _read_json(path).items()
    ]


OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--sources": {
        "required": True,
        "type": _load_manifest,
        "help": "folder of <table>.parquet sources, or a .json manifest",
    },
    "--outside": {
        "required": True,
        "type": _load_external_sources,
        "help": "JSON file that gives each outside source's fields under its name",
    },
    "--data": {"required": True, "help": "folder of <table>.parquet sources"},
    "--events": {"required": True, "help": "Parquet table of events accepted earlier"},
    "--inbox": {"required": True, "help": "folder in which messages land"},
    "--stream": {"default": MESSAGES, "help": "name of the inbox; each needs its own"},
    "--batch-bytes": {"type": int, "help": "most bytes of messages in one micro-batch"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--year": {
        "type": int,
        "default": ESTIMATE_YEAR,
        "help": "year that the events belong to",
    },
    "--replay-year": {
        "type": int,
        "default": RESULT_YEAR,
        "help": "year of students to send",
    },
    "--sample": {"type": int, "help": "send only a uniform sample of this size"},
    "--cut": {
        "type": float,
        "default": LITERACY_THRESHOLD,
        "help": "lowest literate score",
    },
    "--rules": {
        "type": _read_json,
        "default": QUALITY_RULES,
        "help": "JSON file of quality rules in order, as reason: SQL condition",
    },
    "--parts": {
        "nargs": "+",
        "choices": list(TABLE_BUILDERS),
        "default": list(TABLE_BUILDERS),
    },
    "--database": {"default": DATABASE, "help": "database of the published table"},
    "--expect": {
        "type": _read_json,
        "help": "JSON file of input tables and the row counts that they must have",
    },
    "--before": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time; events processed earlier are merged",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "read the lake as of this day (default: newest)",
    },
    "--causes": {
        "action": "store_true",
        "help": "one row per exact cause, not per message",
    },
    "--area": {"choices": list(AREAS), "default": "bronze"},
    "--output": {
        "help": "new folder for the whole result as Parquet, instead of showing it"
    },
    "--show": {"type": int, "default": 50, "help": "rows to show"},
    "statement": {"help": "Spark SQL"},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Snapshot the batch sources into Bronze."""
    ingest_bronze(Lake(spark, args.lake), args.sources, args.run_time)


def _import_events(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap the event log from previously accepted events."""
    import_events(Lake(spark, args.lake), Source(args.events).read(spark))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish one year of Bronze student records to the inbox as event messages."""
    students_df = Lake(spark, args.lake).bronze(STUDENTS).read()
    publish_year(students_df, args.replay_year, args.inbox, args.run_time, args.sample)


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Consume pending inbox messages into the event log and the dead-letter log."""
    messages_df = read_message_stream(spark, args.inbox, args.batch_bytes)
    ingest_stream(Lake(spark, args.lake), messages_df, args.run_time, args.stream)


def _update_live_metrics(spark: SparkSession, args: Arguments) -> None:
    """Update live estimates, early warnings, daily rates and lags from the event log."""
    process_new_events(
        Lake(spark, args.lake), args.run_time, CurationConfig(args.year, args.cut)
    )


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Build the Silver and quarantine tables from Bronze."""
    config = CurationConfig(args.year, args.cut, args.rules)
    lake = Lake(spark, args.lake)
    build_silver(lake, args.run_time, config, args.parts, expected_rows=args.expect)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Build the indicator from Silver and publish it."""
    build_gold(
        Lake(spark, args.lake), args.run_time, args.year, args.database, args.expect
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run bronze, consume, silver and gold, stopping at the first failure."""
    run_all(
        Lake(spark, args.lake),
        args.sources,
        read_message_stream(spark, args.inbox, args.batch_bytes),
        args.run_time,
        CurationConfig(args.year, args.cut, args.rules),
        args.database,
    )


def _reprocess(spark: SparkSession, args: Arguments) -> None:
    """Revalidate quarantined student records against new quality rules."""
    reprocess_quarantine(Lake(spark, args.lake), args.rules, args.run_time)


def _release(spark: SparkSession, args: Arguments) -> None:
    """Reprocess the quarantine, then rebuild and publish Gold."""
    lake = Lake(spark, args.lake)
    release_and_rebuild(
        lake, args.rules, args.run_time, year=args.year, database=args.database
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Rebuild Silver and Gold for every past load date, using the data as of that date."""
    lake = Lake(spark, args.lake)
    results = replay_history(lake, CurationConfig(args.year, args.cut, args.rules))
    _write_or_show(replay_table(spark, results), args)
    if failed_days := [str(result.day) for result in results if result.error]:
        raise LakeError(f"These days were not rebuilt: {', '.join(failed_days)}.")
    publish_table(lake, lake.gold(INDICATOR), args.database)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact older event log batches into fewer files."""
    logger.info(
        "%d events compacted", compact_events(Lake(spark, args.lake), args.before)
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or an audit on the stored tables."""
    _write_or_show(run_report(Lake(spark, args.lake), args.report, args.day), args)


def _overview(spark: SparkSession, args: Arguments) -> None:
    """Summarise statuses and audit results for every snapshot date."""
    _write_or_show(daily_overview(Lake(spark, args.lake)).orderBy(1, 2), args)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the latest official publication into the versioned series."""
    merge_newest_publication(Lake(spark, args.lake), args.run_time)


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Ingest external municipal features and join them to the indicator."""
    build_enriched_indicator(Lake(spark, args.lake), args.outside, args.run_time)


def _dead_letters(spark: SparkSession, args: Arguments) -> None:
    """List dead-letter messages with their rejection reasons and error details."""
    lake = Lake(spark, args.lake)
    dead_letters_df = preview_dead_letters(dead_letter_log(lake).read(), error_detail())
    _write_or_show(
        (
            causes(lake).orderBy("messages", ascending=False)
            if args.causes
            else dead_letters_df
        ),
        args,
    )


def _inventory(spark: SparkSession, args: Arguments) -> None:
    """List row, file and byte counts per table and day."""
    report_df = storage_report(Lake(spark, args.lake), AREAS[args.area])
    _write_or_show(report_df.orderBy("table_name", "load_day"), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL on the published indicator and on views such as bronze_alunos or silver_alunos."""
    lake = Lake(spark, args.lake)
    register_views(lake)
    indicator_table = lake.gold(INDICATOR)
    if indicator_table.exists() and not spark.catalog.tableExists(
        f"`{args.database}`.{INDICATOR}"
    ):
        publish_table(lake, indicator_table, args.database)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of source tables."""
    query = named_queries()[args.name]
    options = (
        {"database": args.database} if "database" in signature(query).parameters else {}
    )
    _write_or_show(query(spark, args.data, **options), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


COMMANDS = {
    "bronze": (_bronze, "--lake --sources --run-time"),
    "import-events": (_import_events, "--lake --events"),
    "publish": (_publish, "--lake --inbox --replay-year --sample --run-time"),
    "consume": (_consume, "--lake --inbox --stream --batch-bytes --run-time"),
    "follow": (_update_live_metrics, "--lake --year --cut --run-time"),
    "silver": (_silver, "--lake --year --cut --rules --parts --expect --run-time"),
    "gold": (_gold, "--lake --year --database --expect --run-time"),
    "run": (
        _run,
        "--lake --sources --inbox --batch-bytes --year --cut --rules --database --run-time",
    ),
    "reprocess": (_reprocess, "--lake --rules --run-time"),
    "release": (_release, "--lake --rules --year --database --run-time"),
    "replay": (_replay, "--lake --year --cut --rules --database --output --show"),
    "compact": (_compact, "--lake --before"),
    "merge": (_merge, "--lake --run-time"),
    "enrich": (_enrich, "--lake --outside --run-time"),
    "report": (_report, "report --lake --day --output --show"),
    "overview": (_overview, "--lake --output --show"),
    "dead-letters": (_dead_letters, "--lake --causes --output --show"),
    "inventory": (_inventory, "--lake --area --output --show"),
    "sql": (_sql, "statement --lake --database --output --show"),
    "query": (_query, "name --data --database --output --show"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="primerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.choices["query"].set_defaults(database=SCRATCH_DATABASE)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("primerlake").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except LakeError as exc:
        logger.error("%s", exc)
        return 1
    return 0
