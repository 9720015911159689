"""The command line. An outside scheduler starts ``daily`` once a day."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from listwright import queries
from listwright.config import Run
from listwright.installation import ConfigError, Installation
from listwright.operators.audiences import newsletter_names
from listwright.operators.ledger import FinishedRun, Status
from listwright.operators.suppression import SUPPRESSION_LISTS
from listwright.plans import daily, lists, maintenance
from listwright.plans.store import Store
from listwright.session import build_session
from listwright.sources import schemas
from listwright.sources.csv_files import bulk_load
from listwright.sources.warehouse import Warehouse
from listwright.streaming import audiences, monitoring, suppression
from listwright.streaming.feeds import read_feed

# The exit status that tells a scheduler to try again later (EX_TEMPFAIL).
UPSTREAM_NOT_READY = 75

STREAMS = ("lists", "bounces", "newcomers", "endpoints", "hourly", "alerts")


@dataclass(frozen=True)
class Job:
    """What a command works with."""

    args: argparse.Namespace
    tables: Warehouse
    store: Store
    run: Run
    reimport: bool


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        installation = Installation.load(args.config, args.at, test=args.test)
    except (ConfigError, OSError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listwright").setLevel(logging.INFO)
    spark = build_session()
    tables = installation.warehouse(spark)
    store = installation.store(spark)
    job = Job(args, tables, store, installation.run, installation.reimport_preferences)
    return args.command(job) or 0


def _daily(job: Job) -> int:
    """Run the daily job, or finish a stopped one, and print its report."""
    tables = job.tables
    if job.args.only:
        if unknown := set(job.args.only).difference(
            newsletter_names(tables["newsletters"])
        ):
            raise SystemExit(f"not in the catalogue: {', '.join(sorted(unknown))}")
        chosen = tables["newsletters"].filter(F.col("name").isin(job.args.only))
        tables = tables.replacing(newsletters=chosen)
    report = daily.daily_refresh(
        tables,
        job.store,
        job.run,
        reimport=job.reimport,
        stop_after=job.args.stop_after,
    )
    print(json.dumps(asdict(report)))
    waiting = report.status in (Status.UPSTREAM_MISSING, Status.UPSTREAM_STALE)
    return UPSTREAM_NOT_READY if waiting else 0


def _backfill(job: Job) -> None:
    """Refresh lists and preferences for skipped days, and print the days done."""
    for date in daily.backfill(
        job.tables, job.store, job.run, job.args.first, job.args.last
    ):
        print(date)


def _stream(job: Job) -> None:
    """Run a streaming job on the files in a folder."""
    tables = job.tables
    store = job.store
    run = job.run
    start, schema, *inputs = {
        "lists": (suppression.grow_lists, schemas.MAIL_EVENTS, store, run),
        "bounces": (suppression.flag_bounces, schemas.MAIL_EVENTS, store, run.rules),
        "newcomers": (
            audiences.announce_subscribers,
            schemas.HEADERS,
            tables,
            store,
            run,
        ),
        "endpoints": (audiences.track_endpoints, schemas.ENDPOINTS, store),
        "hourly": (monitoring.count_hourly, schemas.MAIL_EVENTS, store),
        "alerts": (monitoring.alert_on_late_mail, schemas.MAIL_EVENTS, store),
    }[job.args.name]
    feed = read_feed(store.spark, job.args.feed, schema)
    checkpoint = store.path(f"checkpoints/{job.args.name}")
    start(feed, *inputs, checkpoint, job.args.every).awaitTermination()


def _query(job: Job) -> None:
    """Answer a named query on the tables as they are now, changing none of them."""
    query = queries.get_queries_by_name()[job.args.name]
    settings = {"run": job.run} if "run" in inspect.signature(query).parameters else {}
    result = query(job.store.spark, job.store.over(job.tables), **settings)
    if job.args.output:
        result.write.parquet(job.args.output)
    else:
        result.show(truncate=False)


def _launch_newsletter(job: Job) -> None:
    """Add a newsletter's column to the preferences, filled from another audience."""
    maintenance.launch_newsletter(job.store, job.args.flag, job.args.seed_flag)


def _repair_preferences(job: Job) -> None:
    """Merge the preferences to one row per address."""
    print(maintenance.repair_preferences(job.store).latest().path)
    if job.args.adopt:
        maintenance.apply_preference_repair(job.store)


def _import_preferences(job: Job) -> None:
    """Replace the stored preferences by the source table, where readers make their choices."""
    daily.import_preferences(job.tables, job.store)


def _stage_preferences(job: Job) -> None:
    """Write the preferences as CSV files for a bulk load, and print their folder."""
    print(maintenance.stage_preferences(job.store))


def _load_list(job: Job) -> None:
    """Append CSV files of addresses to a suppression list."""
    bulk_load(job.store.lists[job.args.list], job.args.path)


def _escalate_soft_bounces(job: Job) -> None:
    """Store the addresses that keep soft-bouncing, and print their folder."""
    lists.escalate_soft_bounces(job.store, job.tables["mail_events"], job.run.rules)
    print(job.store.soft_bounced.latest().path)


def _compact(job: Job) -> None:
    """Rewrite the tables that are appended to, each into a folder per part."""
    streamed = (audiences.newcomers, *monitoring.APPENDED_TABLES)
    for table in (
        *job.store.lists.values(),
        *(opened(job.store) for opened in streamed),
    ):
        if table.exists():
            table.update(lambda rows: rows)


def _prune_endpoints(job: Job) -> None:
    """Drop superseded, stale and suppressed endpoints."""
    maintenance.prune_endpoints(job.store, job.run, job.args.keep_days)


def _validate_contacts(job: Job) -> None:
    """Store the CRM's clean contacts and quarantine the rest, and print the two folders."""
    for table in maintenance.validate_contacts(
        job.store, job.tables["contacts"], job.run.rules
    ):
        print(table.latest().path)


def _record_run(job: Job) -> None:
    """Enter another job's finished run in the ledger, such as the upstream load's."""
    finished = FinishedRun(job.args.job, job.run.at, job.args.seconds)
    daily.record_finished_runs(job.store, [finished], job.run.schedule)


def _superseded(job: Job) -> None:
    """Print the store's folders that no new reader opens, for a retention policy to expire."""
    for path in job.store.superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="listwright", description="Keep mailing lists current."
    )
    parser.add_argument("--config", required=True, help="the installation's TOML file")
    parser.add_argument("--test", action="store_true", help="work on the test twins")
    parser.add_argument(
        "--at",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(dt.UTC),
        help="the run time, in UTC unless it has an offset (default: now)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Job], int | None]) -> Callable[..., argparse.Action]:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    argument = add(_daily)
    argument("--stop-after", choices=daily.STEPS)
    argument(
        "--only", nargs="+", metavar="NEWSLETTER", help="publish only these newsletters"
    )

    argument = add(_backfill)
    argument("first", type=dt.date.fromisoformat)
    argument("last", type=dt.date.fromisoformat)

    argument = add(_stream)
    argument("name", choices=STREAMS)
    argument("feed", help="the folder in which Parquet files arrive")
    argument("--every", help="keep running at this interval, such as '1 minute'")

    argument = add(_query)
    argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="one of %(choices)s",
    )
    argument(
        "--output",
        help="a new folder for the whole result (default: show its first rows)",
    )

    argument = add(_launch_newsletter)
    argument("flag")
    argument("seed_flag")

    add(_repair_preferences)(
        "--adopt", action="store_true", help="replace the live table too"
    )
    add(_import_preferences)
    add(_stage_preferences)

    argument = add(_load_list)
    argument("list", choices=SUPPRESSION_LISTS)
    argument("path")

    add(_prune_endpoints)(
        "--keep-days", type=int, default=maintenance.ENDPOINT_KEEP_DAYS
    )
    add(_validate_contacts)
    add(_escalate_soft_bounces)
    add(_compact)

    argument = add(_record_run)
    argument("job")
    argument("seconds", type=float)

    add(_superseded)
    return parser
