"""Mirror published statistics into a store and report on them.

The exit status is 1 if any root, file or call failed. All other work is done first.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from statmirror.jobs import daily, landing, mirror, repair, reports, wide_join
from statmirror.plans.catalog import named_queries
from statmirror.scratch import releasing_scratch
from statmirror.session import build_session
from statmirror.sources.http_client import HttpClient
from statmirror.sources.live_hosts import LiveHosts
from statmirror.sources.manifest import Manifest, read_manifest
from statmirror.sources.roots import InvalidRootsError, read_roots
from statmirror.sources.store import ObjectStore
from statmirror.sources.versioned import write_table
from statmirror.streaming import arrivals
from statmirror.streaming.runner import StreamRun

Options = argparse.Namespace

LOCATIONS = {
    "roots": "the mirrors' settings, as Parquet or, if the name ends in .jsonl, as JSON lines",
    "manifest": "the folder of the mirrors' state",
    "store": "the folder of the object store",
    "series": "a tab-separated series file, or a folder of them",
    "population": "a population document",
    "tables": "the folder of the Parquet tables",
    "out": "the folder for results and for lists of problems",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = build_session()
    try:
        with releasing_scratch(spark):
            return 0 if options.run(spark, options) else 1
    except (FileNotFoundError, FileExistsError, InvalidRootsError) as error:
        parser.error(str(error))


def _run_init(spark: SparkSession, options: Options) -> bool:
    """start an empty manifest; the next cycle will purge each root's prefix"""
    Manifest.create(spark, options.manifest)
    return True


def _run_mirror(spark: SparkSession, options: Options) -> bool:
    """run one mirror cycle for every root"""
    manifest = Manifest(spark, options.manifest)
    store = ObjectStore(spark, options.store)
    roots = read_roots(spark, options.roots)
    hosts = _build_hosts(options)
    refresh = options.refresh_unversioned
    cycle = mirror.sync_mirror(
        roots, manifest, store, hosts, options.out, refresh, options.wave
    )
    write_table(cycle.outcomes, f"{options.out}/outcomes")
    return cycle.problems().isEmpty()


def _run_land(spark: SparkSession, options: Options) -> bool:
    """land every root's API answer"""
    roots = read_roots(spark, options.roots)
    store = ObjectStore(spark, options.store)
    landings = landing.land_api_documents(
        roots, store, _build_hosts(options), options.out
    )
    return landings.filter("error IS NOT NULL").isEmpty()


def _run_daily(spark: SparkSession, options: Options) -> bool:
    """take every root through mirror, landing and reports"""
    manifest = Manifest(spark, options.manifest)
    store = ObjectStore(spark, options.store)
    roots = read_roots(spark, options.roots)
    hosts = _build_hosts(options)
    settings = _build_report_settings(options)
    summary = daily.run_daily_pipeline(
        roots, manifest, store, hosts, options.out, settings, options.wave
    )
    return (
        write_table(summary, f"{options.out}/summary")
        .filter("stopped_at IS NOT NULL")
        .isEmpty()
    )


def _run_repair(spark: SparkSession, options: Options) -> bool:
    """copy vanished files again and delete untracked objects"""
    state = read_manifest(spark, options.manifest)
    store = ObjectStore(spark, options.store)
    roots = read_roots(spark, options.roots)
    hosts = _build_hosts(options)
    repairs = repair.repair_mirror(roots, state, store, hosts, options.out)
    return (
        write_table(repairs, f"{options.out}/repairs")
        .filter("error IS NOT NULL")
        .isEmpty()
    )


def _run_reclaimable(spark: SparkSession, options: Options) -> bool:
    """list the files of deleted objects, for the storage's own expiry tool"""
    write_table(
        ObjectStore(spark, options.store).reclaimable(), f"{options.out}/reclaimable"
    )
    return True


def _run_reports(spark: SparkSession, options: Options) -> bool:
    """write the three reports from raw files"""
    reports.run_reports(
        spark,
        options.series,
        options.population,
        options.out,
        _build_report_settings(options),
    )
    return True


def _run_join(spark: SparkSession, options: Options) -> bool:
    """join raw files by year with all their columns and members, known or not"""
    wide_join.join_all_columns(spark, options.series, options.population, options.out)
    return True


def _run_watch(spark: SparkSession, options: Options) -> bool:
    """write the three reports whenever the store announces a population document"""
    landed = arrivals.filter_watched_arrivals(
        ObjectStore(spark, options.store).events(), options.prefix
    )
    run = StreamRun(f"{options.out}/watch", options.every)
    arrivals.refresh_on_arrival(landed, lambda: _run_reports(spark, options), run)
    return True


def _run_query(spark: SparkSession, options: Options) -> bool:
    """run a named query over a folder of tables, write its result and show its first rows"""
    result = named_queries()[options.name](spark, options.tables)
    write_table(result, f"{options.out}/{options.name}").show()
    return True


def _build_hosts(options: Options) -> LiveHosts:
    return LiveHosts(
        HttpClient(
            dict(options.header), options.backoff, max_wait_seconds=options.max_wait
        ),
        max_requests=options.max_requests,
        max_per_host=options.max_per_host,
        timeout_seconds=options.timeout,
        download_timeout_seconds=options.download_timeout,
        max_depth=options.max_depth,
    )


def _build_report_settings(options: Options) -> reports.ReportSettings:
    return reports.ReportSettings(options.series_id, options.period, *options.years)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statmirror", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, locations: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        for location in locations.split():
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATIONS[location]
            )
        return subparser

    http_parser = _build_http_parser()
    report_parser = _build_report_parser()
    add_command("init", _run_init, "manifest")
    add_command(
        "mirror", _run_mirror, "roots manifest store out", http_parser
    ).add_argument(
        "--refresh-unversioned",
        action="store_true",
        help="always copy files that have no version",
    )
    add_command("land", _run_land, "roots store out", http_parser)
    add_command(
        "daily", _run_daily, "roots manifest store out", http_parser, report_parser
    )
    add_command("repair", _run_repair, "roots manifest store out", http_parser)
    add_command("reclaimable", _run_reclaimable, "store out")
    add_command("reports", _run_reports, "series population out", report_parser)
    add_command("join", _run_join, "series population out")
    watch = add_command(
        "watch", _run_watch, "store series population out", report_parser
    )
    watch.add_argument(
        "--prefix", default=arrivals.WATCHED_PREFIX, help="the keys to watch"
    )
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    query = add_command("query", _run_query, "tables out")
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def _build_http_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    defaults = LiveHosts()
    parser.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    for flag, arg_type, default, help_text in [
        ("--max-requests", int, defaults.max_requests, "requests at once"),
        ("--max-per-host", int, defaults.max_per_host, "requests at once to one host"),
        ("--timeout", float, defaults.timeout_seconds, "seconds to wait for an answer"),
        (
            "--download-timeout",
            float,
            defaults.download_timeout_seconds,
            "the same for a file",
        ),
        (
            "--backoff",
            float,
            defaults.client.backoff_seconds,
            "seconds before the second attempt",
        ),
        (
            "--max-wait",
            float,
            defaults.client.max_wait_seconds,
            "fail beyond this Retry-After",
        ),
        (
            "--max-depth",
            int,
            defaults.max_depth,
            "abort a root with directories deeper than this",
        ),
        (
            "--wave",
            int,
            None,
            "files between two commits, if fewer than 1,000 for each core",
        ),
    ]:
        description = f"{help_text} (default: {default})"
        parser.add_argument(
            flag, type=arg_type, default=default, metavar="N", help=description
        )
    return parser


def _build_report_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    defaults = reports.DEFAULT_SETTINGS
    parser.add_argument(
        "--series-id", default=defaults.series_id, help="the series to join"
    )
    parser.add_argument("--period", default=defaults.period, help="the period to join")
    parser.add_argument(
        "--years",
        type=int,
        nargs=2,
        default=(defaults.first_year, defaults.last_year),
        metavar=("FIRST", "LAST"),
        help="the range of the population statistics",
    )
    return parser
