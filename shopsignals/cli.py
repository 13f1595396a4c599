"""Build baskets, profiles and cart campaigns from a web shop's event log."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.events import EVENT_WEIGHTS
from shopsignals.jobs import (
    affinity_profiles,
    all_phases,
    answers,
    cart_campaign,
    erasure,
    handover,
    incremental,
    ingest,
    market_basket,
    serving,
    weekly_history,
)
from shopsignals.operators import affinity, lookups
from shopsignals.operators.exports import LOADED
from shopsignals.plans.scratch import materialize
from shopsignals.queries.catalog import all_queries
from shopsignals.reporting import JobError, logger
from shopsignals.schemas import INPUT_SCHEMAS
from shopsignals.session import build_session
from shopsignals.sources.files import read_lines
from shopsignals.sources.logs import LOG_FORMATS, REQUIRED_COLUMNS, read_log
from shopsignals.sources.store import Store, Table
from shopsignals.sources.tables import read_table, stream_table
from shopsignals.streaming import (
    carts,
    clean_log,
    discounts,
    leaders,
    pairs,
    recoveries,
    visits,
)

_MERGE_FUNCTIONS = {
    "scores": incremental.add_scores,
    "pairs": incremental.add_co_purchases,
    "funnel": incremental.add_funnel_days,
    "sketches": incremental.add_user_sketches,
}

# Request kind -> (lookup function, serving table, required options).
_LOOKUPS = {
    "recommend": (lookups.recommendations, serving.PROFILES, ["user"]),
    "discount": (lookups.discount_decisions, serving.PROFILES, ["user", "item"]),
    "together": (lookups.bought_together, serving.PAIRS, ["item"]),
    "interested": (lookups.interested_users, serving.PROFILES, ["item"]),
}

# Stream name -> (start function, source tables, whether it needs profiles).
_STREAMS = {
    "clean-log": (clean_log.start, ["shop_log"], False),
    "profiles": (leaders.start_profiles, ["shop_log"], False),
    "trending": (leaders.start_trending, ["shop_log"], False),
    "pairs": (pairs.start, ["shop_log"], False),
    "visits": (visits.start, ["shop_log"], False),
    "alerts": (carts.start_alerts, ["shop_log"], True),
    "recoveries": (recoveries.start, ["campaign_sends", "shop_log"], False),
    "discounts": (discounts.start, ["lookup_requests"], True),
}

_PATH_HELP = {
    "log": "the event log: Parquet, headed CSV or JSON Lines files, or the output of 'ingest'",
    "output": "the folder to publish into",
    "store": "the folder of the serving store",
    "data": "the folder that holds the input tables as <name>.parquet",
    "files": "the delivered CSV files",
    "deliveries": "the delivered files of any layout, in folders named load_date=<date>",
    "requests": "the Parquet table of lookup requests",
    "sends": "the Parquet table of messages sent so far",
    "profiles": "the export's JSON files",
    "pairs": "the export's pair CSV files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the input is rejected or a lookup finds nothing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session("shopsignals"), args)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopsignals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[..., None], *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        if "log" in paths:
            subparser.add_argument(
                "--format", choices=LOG_FORMATS, help="format of the log"
            )
        return subparser

    for name, run in (("ingest", _run_ingest), ("handover", _run_handover)):
        subparser = add_command(name, run, "files", "output")
        subparser.add_argument(
            "--load-date", type=dt.date.fromisoformat, help="default: today"
        )

    add_command("load", _run_load, "deliveries", "output")
    add_command("compact", _run_compact, "output")
    add_command("campaign", _run_campaign, "log", "store", "output")
    add_command("answer", _run_answer, "requests", "store", "output")
    add_command("send-list", _run_send_list, "log", "store", "sends", "output")
    add_command("upsert-profiles", _run_upsert_profiles, "log", "store")
    add_command("export-profiles", _run_export_profiles, "store", "output")
    add_command("partners", _run_partners, "log", "store")
    add_command("history", _run_history, "log", "output")

    subparser = add_command("baskets", _run_baskets, "log", "output")
    subparser.add_argument(
        "--top-products", type=int, default=20, help="default: %(default)s"
    )
    subparser.add_argument(
        "--top-pairs", type=int, default=100, help="default: %(default)s"
    )

    subparser = add_command("affinity", _run_affinity, "log", "output")
    subparser.add_argument(
        "--length",
        type=int,
        default=affinity.PROFILE_LENGTH,
        help="products per profile",
    )
    for event_type, weight in EVENT_WEIGHTS.items():
        subparser.add_argument(
            f"--{event_type}", type=int, default=weight, help="the event's weight"
        )

    subparser = add_command("erase", _run_erase, "data", "output")
    subparser.add_argument("--retention-days", type=int, default=erasure.RETENTION_DAYS)

    subparser = add_command("locate", _locate, "output")
    subparser.add_argument(
        "--superseded", action="store_true", help="list what may be deleted"
    )

    subparser = add_command(
        "refresh-store", _run_refresh_store, "profiles", "pairs", "store"
    )
    subparser.add_argument(
        "--export-date", type=dt.date.fromisoformat, default=dt.date.today()
    )

    subparser = add_command("all-phases", _run_all_phases, "log", "output")
    subparser.add_argument(
        "--run-id", required=True, help="repeat an id to resume that run"
    )
    subparser.add_argument(
        "--parse-once", action="store_true", help="stage a text log as Parquet"
    )

    subparser = add_command("merge", _run_merge, "log", "store")
    subparser.add_argument("table", choices=_MERGE_FUNCTIONS)

    subparser = add_command("lookup", _run_lookup, "store")
    subparser.add_argument("kind", choices=_LOOKUPS)
    subparser.add_argument("--user")
    subparser.add_argument("--item")

    subparser = add_command("stream", _run_stream, "data", "output")
    subparser.add_argument("name", choices=_STREAMS)
    subparser.add_argument(
        "--store", help="take the profiles from this store, as they are now"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument(
        "--settle",
        action="store_true",
        help="alerts: the log has ended, so decide waiting carts",
    )

    subparser = add_command("query", _run_query, "data")
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    return parser


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV deliveries and quarantine malformed lines."""
    ingest.run(read_lines(spark, args.files), Store(spark, args.output), args.load_date)


def _run_handover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new CSV deliveries, then refresh the outputs of all four phases."""
    handover.run(read_lines(spark, args.files), args.output, args.load_date)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish deliveries with mixed formats and schemas as one typed log."""
    ingest.load_mixed(args.deliveries, Store(spark, args.output))


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish copies of the personal data tables without inactive users, plus a receipt."""
    tables = [
        read_table(spark, args.data, table.name)
        for table in erasure.REDACTED_TABLES.values()
    ]
    erasure.run(*tables, Store(spark, args.output), args.retention_days)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by repeated merges or micro-batches."""
    Store(spark, args.output).compact()


def _run_baskets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the most frequent basket products and pairs."""
    output = Store(spark, args.output)
    market_basket.run(
        _read_event_log(spark, args), output, args.top_products, args.top_pairs
    )


def _run_affinity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every user's top products and a run summary."""
    weights = {event_type: getattr(args, event_type) for event_type in EVENT_WEIGHTS}
    affinity_profiles.run(
        _read_event_log(spark, args), Store(spark, args.output), weights, args.length
    )


def _run_refresh_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace both serving tables with an export, or reject the entire export."""
    attempt = serving.refresh(
        Store(spark, args.store), args.profiles, args.pairs, args.export_date
    )
    if attempt["status"] != LOADED:
        raise JobError(f"the export was refused: {attempt['status']}")


def _run_campaign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the discount and reminder lists for abandoned carts."""
    profiles = _read_serving_table(spark, args, serving.PROFILES)
    cart_campaign.run(_read_event_log(spark, args), profiles, Store(spark, args.output))


def _run_send_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the next message to send to each user."""
    profiles = _read_serving_table(spark, args, serving.PROFILES)
    sends = spark.read.schema(INPUT_SCHEMAS["campaign_sends"]).parquet(args.sends)
    cart_campaign.publish_send_list(
        _read_event_log(spark, args), profiles, sends, Store(spark, args.output)
    )


def _run_all_phases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run baskets, affinity, store refresh and campaign in order."""
    log = _read_event_log(spark, args)
    if args.parse_once:
        log = materialize(log.select(*REQUIRED_COLUMNS))
    all_phases.run(log, args.output, args.run_id)


def _run_export_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored profiles as CSV, JSON and Parquet."""
    profiles = _read_serving_table(spark, args, serving.PROFILES)
    affinity_profiles.export_profiles(profiles, Store(spark, args.output))


def _run_partners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace every product's bought-together document."""
    serving.publish_partners(Store(spark, args.store), _read_event_log(spark, args))


def _run_upsert_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert profiles for the users in the log, leaving other profiles unchanged."""
    new_profiles = affinity.build_profiles(
        affinity.compute_product_scores(_read_event_log(spark, args))
    )
    serving.upsert_profiles(Store(spark, args.store), new_profiles)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new deliveries of a log into a table."""
    log = _read_dated_log(spark, args)
    incremental.merge_deliveries(
        log, Store(spark, args.store), _MERGE_FUNCTIONS[args.table]
    )


def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the weekly profile versions and campaign changes from a log's new deliveries."""
    weekly_history.run(_read_dated_log(spark, args), Store(spark, args.output))


def _run_answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish responses for a table of lookup requests."""
    requests = spark.read.schema(INPUT_SCHEMAS["lookup_requests"]).parquet(
        args.requests
    )
    tables = [
        _read_serving_table(spark, args, table)
        for table in (serving.PROFILES, serving.PAIRS)
    ]
    answers.run(requests, *tables, Store(spark, args.output))


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one lookup against the serving store and print the result as JSON Lines."""
    lookup_fn, table, required_options = _LOOKUPS[args.kind]
    if any(getattr(args, option) is None for option in required_options):
        raise JobError(f"'{args.kind}' needs --{' and --'.join(required_options)}")
    request = lookups.create_single_request(spark, args.kind, args.user, args.item)
    rows = (
        lookup_fn(request, _read_serving_table(spark, args, table))
        .drop("request_id")
        .collect()
    )
    serving_tables = map(
        Store(spark, args.store).read, (serving.PROFILES, serving.PAIRS)
    )
    if lookups.replies(request, *serving_tables).first()["status"] == lookups.NOT_FOUND:
        raise JobError(
            f"{required_options[0]} {getattr(args, required_options[0])!r} not found"
        )
    for row in rows:
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a stream; without --every it stops after processing all available data."""
    if args.settle and (args.name != "alerts" or args.every):
        raise JobError("--settle is for the alerts stream, without --every")
    start_stream, source_tables, needs_profiles = _STREAMS[args.name]
    inputs = [stream_table(spark, args.data, name) for name in source_tables]
    if needs_profiles and args.store:
        inputs.append(_read_serving_table(spark, args, serving.PROFILES))
    elif needs_profiles:
        inputs.append(read_table(spark, args.data, "stored_profiles"))
    start_stream(*inputs, args.output, args.every).awaitTermination()
    if args.settle:
        carts.flush_pending_alerts(Store(spark, args.output), profiles=inputs[-1])


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result or show the first rows."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold the current files of an output or store."""
    store = Store(spark, args.output)
    print(
        json.dumps(
            store.superseded() if args.superseded else store.locations(), indent=2
        )
    )


def _read_event_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_log(spark, args.log, args.format)


def _read_dated_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the log and fail on a null ``load_date``, as incremental jobs would skip such rows."""
    log = _read_event_log(spark, args)
    if not log.filter("load_date IS NULL").isEmpty():
        raise JobError(f"{args.log} needs a load_date on every row")
    return log


def _read_serving_table(
    spark: SparkSession, args: argparse.Namespace, table: Table
) -> DataFrame:
    """Read a serving table. Fail if it is missing, so a wrong path isn't read as an empty store."""
    store = Store(spark, args.store)
    if table.name not in store.locations():
        raise JobError(f"{args.store} has no '{table.name}' table")
    return store.read(table)
