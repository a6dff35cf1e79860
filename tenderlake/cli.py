"""The command line: ``python -m tenderlake --warehouse FOLDER COMMAND``."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.analytics import (
    agencies,
    amounts,
    breakdowns,
    deadlines,
    keywords,
    trends,
)
from tenderlake.entities import identities, purchases
from tenderlake.jobs import (
    compaction,
    deliveries,
    ingest,
    merge,
    models,
    refresh,
    repair,
)
from tenderlake.learning import predictors, segments, topics
from tenderlake.operators.snapshot import temporary_snapshots
from tenderlake.plans.marts import MARTS
from tenderlake.plans.staging import stage
from tenderlake.quality import audits
from tenderlake.questions import adhoc, answers
from tenderlake.session import get_session
from tenderlake.sources import extracts
from tenderlake.sources.database import Database
from tenderlake.sources.warehouse import Warehouse
from tenderlake.streaming import events, inbox, loads, monitors

REPORTS = (
    agencies.activity_spells,
    agencies.cohorts,
    agencies.rolling_spend,
    agencies.spend_concentration,
    agencies.top_buyers,
    amounts.award_savings,
    amounts.estimate_outliers,
    amounts.largest_notices,
    audits.collection_lag,
    audits.contradictions,
    audits.profile,
    audits.repeated_control_numbers,
    audits.unknown_codes,
    breakdowns.by_kind_of_buyer,
    breakdowns.by_place,
    breakdowns.by_value_band,
    deadlines.bid_windows,
    deadlines.closing_soon,
    identities.identity_groups,
    identities.master_records,
    identities.name_matches,
    identities.resolved_agencies,
    keywords.top_words,
    purchases.counted_once,
    purchases.families,
    purchases.reissues,
    segments.agency_segments,
    topics.object_topics,
    trends.forecast_volume,
    trends.monthly_trend,
)
PREDICTORS = {
    "estimate": predictors.EstimatePredictor(),
    "award": predictors.AwardPredictor(),
    "method": predictors.MethodPredictor(),
    "sphere": predictors.SpherePredictor(),
}
STREAMS = {
    "land": loads.land_new_ids,
    "marts": loads.keep_marts_current,
    "latest": loads.keep_latest_versions,
    "checks": monitors.check_deliveries,
    "hourly": monitors.count_hourly_volume,
    "late": monitors.divert_late_rows,
    "status": events.raise_status_changes,
    "alerts": events.raise_keyword_alerts,
}

# These end a command with a message; anything else is a defect, and keeps its traceback.
_INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    ValueError,
    ingest.RejectedRows,
    refresh.ChecksFailed,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if rows or checks stopped it, or it was refused."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with temporary_snapshots():
            options.run(
                Warehouse(get_session(options.master), options.warehouse), options
            )
    except _INPUT_ERRORS as error:
        print(f"tenderlake: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Load source rows into the landing table."""
    source = _read_source(warehouse, options, options.limit)
    ingest.ingest(source, warehouse, options.mode, options.limit, options.strict)


def _run(warehouse: Warehouse, options: Namespace) -> None:
    """Go from source to marts, and report the checks."""
    refresh.run_batch(
        _read_source(warehouse, options),
        warehouse,
        _resolve_today(options),
        options.mode,
    )


def _deliveries(warehouse: Warehouse, options: Namespace) -> None:
    """Load a folder of daily deliveries."""
    messages = extracts.read_extract(warehouse.spark, options.source, "deliveries")
    if options.mode == "merge":
        deliveries.merge_deliveries(messages, warehouse, warehouse.landing)
    elif options.mode == "history":
        deliveries.store_history(messages, warehouse)
    else:
        deliveries.load_deliveries(messages, warehouse, strict=options.mode == "strict")


def _models(warehouse: Warehouse, options: Namespace) -> None:
    """Build all or some models, whatever the checks say."""
    built = models.run_models(
        _read_landing(warehouse), warehouse, _resolve_today(options), options.select
    )
    models.measure_models(warehouse.spark, built).show(truncate=False)


def _check(warehouse: Warehouse, _: Namespace) -> None:
    """Run the staging checks, and keep their report."""
    if failed := refresh.record_checks(stage(_read_landing(warehouse)), warehouse):
        raise refresh.ChecksFailed(failed)


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Update the marts: if all checks pass, from the rows that pass, or from new rows only."""
    staged = stage(_read_landing(warehouse))
    today = _resolve_today(options)
    if options.select and options.mode != "if-sound":
        raise ValueError("--select goes with --mode if-sound")
    if options.mode == "new-rows":
        merge.merge_new_notices(warehouse, today)
    elif options.mode == "sound-rows":
        refresh.refresh_from_sound_rows(staged, warehouse, today)
    elif failed := refresh.refresh_if_valid(staged, warehouse, today, options.select):
        raise refresh.ChecksFailed(failed)


def _dedupe(warehouse: Warehouse, _: Namespace) -> None:
    """Repair the landing table to one row per id."""
    repair.deduplicate_landing(warehouse)


def _adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Start the landing table from existing files, without copying them."""
    warehouse.landing.adopt(options.source)


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge a table's small files, and list the folders that it no longer uses."""
    table = warehouse.table(options.table)
    compaction.compact(table, options.file_mb * 1024**2)
    print(*table.unused_folders(), sep="\n")


def _show(warehouse: Warehouse, options: Namespace) -> None:
    """Show the first rows of a model, or else of the landing table."""
    landing = _read_landing(warehouse)
    if options.model:
        rows = models.preview_model(
            landing, options.model, _resolve_today(options), options.limit
        )
    else:
        rows = models.preview_landing(landing, options.limit)
    rows.show(options.limit, truncate=False)


def _changes(warehouse: Warehouse, options: Namespace) -> None:
    """Show what the latest refresh changed in a mart, the largest differences first."""
    changes = models.diff_mart_versions(warehouse, MARTS[options.mart])
    changes.orderBy(F.abs("notices").desc()).show(options.limit, truncate=False)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a query over the three marts."""
    models.publish_marts(warehouse)
    rows = adhoc.run_sql(warehouse.spark, options.query, options.parameters)
    rows.show(options.limit, truncate=False)


def _ask(warehouse: Warehouse, options: Namespace) -> None:
    """Answer a question in Portuguese from the three marts."""
    models.publish_marts(warehouse)
    rows = answers.ask(warehouse.spark, options.question)
    rows.select("answer").show(options.limit, truncate=False)


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Store a report on the landing table under its name, and show its first rows."""
    [report] = [report for report in REPORTS if report.__name__ == options.name]
    if "today" in inspect.signature(report).parameters:
        report = partial(report, today=_resolve_today(options))
    table = warehouse.table(f"reports/{options.name}")
    table.replace(report(_read_landing(warehouse)))
    table.read().show(options.limit)


def _predict(warehouse: Warehouse, options: Namespace) -> None:
    """Store each notice's prediction from a stored model, which --train first fits."""
    predictor = PREDICTORS[options.target]
    landing = _read_landing(warehouse)
    if options.train:
        predictor.train(landing, options.model)
    scored = predictor.score(landing, options.model)
    predictions = [name for name in scored.columns if name not in landing.columns]
    warehouse.table(f"predictions/{options.target}").replace(
        scored.select("id", *predictions)
    )


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on the deliveries in an inbox."""
    job = STREAMS[options.job]
    if options.job in ("marts", "alerts"):
        job = partial(job, today=options.today)
    if options.job == "alerts":
        if not options.terms:
            raise ValueError("alerts need --terms")
        terms = warehouse.spark.read.schema(schemas.WATCHED_TERMS).parquet(
            options.terms
        )
        job = partial(job, terms=terms)
    messages = inbox.read_inbox(warehouse.spark, options.inbox)
    job(messages, warehouse, every=options.every).awaitTermination()


def _resolve_today(options: Namespace) -> date:
    return options.today or date.today()


def _read_landing(warehouse: Warehouse) -> DataFrame:
    if not warehouse.landing.exists():
        raise FileNotFoundError(
            f"nothing has been loaded into {warehouse.landing.path}"
        )
    return warehouse.landing.read()


def _read_source(
    warehouse: Warehouse, options: Namespace, limit: int | None = None
) -> DataFrame:
    if options.source.startswith("jdbc:"):
        properties = (
            json.loads(options.properties.read_text()) if options.properties else {}
        )
        database = Database(options.source, properties)
        if limit and not options.state:
            return database.read_sample(warehouse.spark, limit, options.table)
        source = database.read_source(
            warehouse.spark, options.table, options.connections
        )
    else:
        source = extracts.read_extract(warehouse.spark, options.source, options.format)
    return extracts.filter_by_state(source, options.state) if options.state else source


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tenderlake")
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the current date"
    )
    parser.add_argument(
        "--master", help="default: what spark-submit was given, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, run: Callable, *modes: str) -> ArgumentParser:
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if modes:
            usual = modes[0]
            added.add_argument(
                "--mode", choices=modes, default=usual, help=f"default: {usual}"
            )
        return added

    load = command("ingest", _ingest, ingest.FULL, ingest.INCREMENTAL)
    load.add_argument("--limit", type=int, help="load only this many of the lowest ids")
    load.add_argument(
        "--strict", action="store_true", help="load nothing if a row is rejected"
    )
    for reader in (load, command("run", _run, ingest.FULL, ingest.INCREMENTAL)):
        reader.add_argument("source", help="a file, a folder or a JDBC address")
        reader.add_argument("--format", choices=extracts.FORMATS, default="parquet")
        reader.add_argument(
            "--state", help="read only the rows with exactly this state code"
        )
        reader.add_argument(
            "--table", default="pncp_dados_brutos", help="the database table"
        )
        reader.add_argument(
            "--properties", type=Path, help="a JSON file with user and password"
        )
        reader.add_argument(
            "--connections", type=int, default=8, help="parallel database reads"
        )

    delivered = command(
        "deliveries", _deliveries, "insert", "strict", "merge", "history"
    )
    delivered.add_argument("source", help="Parquet files of messages")
    checked = command("refresh", _refresh, "if-sound", "sound-rows", "new-rows")
    for builder in (checked, command("models", _models)):
        builder.add_argument(
            "--select", nargs="+", default=(), help="names of models or layers"
        )
    command("check", _check)
    command("dedupe", _dedupe)
    command("adopt", _adopt).add_argument(
        "source", help="Parquet files with the landing columns"
    )
    compact = command("compact", _compact)
    compact.add_argument("table", help="the name of a stored table")
    compact.add_argument("--file-mb", type=int, default=128, help="the size to aim at")

    show = command("show", _show)
    sql = command("sql", _sql)
    ask = command("ask", _ask)
    show.add_argument("model", nargs="?", choices=models.MODELS)
    sql.add_argument("query")
    sql.add_argument(
        "--parameters", type=json.loads, help="a JSON object with a value per :name"
    )
    ask.add_argument("question")
    report = command("report", _report)
    report.add_argument("name", choices=[function.__name__ for function in REPORTS])
    changes = command("changes", _changes)
    changes.add_argument("mart", choices=MARTS)
    for printer in (show, sql, ask, report, changes):
        printer.add_argument("--limit", type=int, default=20, help="rows to print")

    predict = command("predict", _predict)
    predict.add_argument("target", choices=PREDICTORS)
    predict.add_argument(
        "model", help="the folder of the model; a new one with --train"
    )
    predict.add_argument("--train", action="store_true")

    stream = command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="the folder in which deliveries arrive")
    stream.add_argument("--every", help="go on at this interval, such as '5 minutes'")
    stream.add_argument("--terms", help="Parquet files of watched terms, for alerts")
    return parser
