"""Command-line interface: ``python -m rallylake <job> --output <lake> [options]``. Also runs under ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from rallylake.certification.queries import (
    evidence_plausibility_profile,
    release_turnover,
)
from rallylake.certification.rules import Baselines
from rallylake.certification.thresholds import PROFILES
from rallylake.certification.turnover import compare_snapshots, get_snapshot_store
from rallylake.errors import RallylakeError
from rallylake.gold.method import SCENARIOS, ScoringConfig
from rallylake.gold.rating_audit import audit_ratings
from rallylake.gold.selection import UNSELECTED_STATUS
from rallylake.plans.audits import audit_gold, audit_silver
from rallylake.plans.bronze import ingest
from rallylake.plans.certify import certify
from rallylake.plans.compare import compare_runs, compare_with_month_before
from rallylake.plans.dashboards import publish_selection_dashboards
from rallylake.plans.deliveries import apply_delivery
from rallylake.plans.diagnose import diagnose_team_identity
from rallylake.plans.gold import build_gold, published_products, verify_gold
from rallylake.plans.history import table_history
from rallylake.plans.reconcile import reconcile_stored_layers
from rallylake.plans.refresh import refresh
from rallylake.plans.release_catalog import collect_silver_object_stats, publish_catalog
from rallylake.plans.runs import get_run_statuses
from rallylake.plans.silver import build_silver, summarize_rules
from rallylake.plans.studies import (
    publish_monthly_scorecards,
    publish_roster,
    train_models,
)
from rallylake.session import build_session
from rallylake.sources.inventory import check_inventory
from rallylake.sources.lake import DEFAULT_RELEASE, Lake
from rallylake.sources.release import CleanRelease

log = logging.getLogger("rallylake")

JOB_FAILED, CHECK_FAILED = 1, 3
_MAX_DISPLAY_ROWS = 200

_OPTIONS = {
    "--output": {
        "required": True,
        "help": "folder or URI that holds the tables of all releases",
    },
    "--release": {
        "default": DEFAULT_RELEASE,
        "help": "name of the release (default: %(default)s)",
    },
    "--database": {
        "help": "afterwards, publish the release's tables and views in this catalog database"
    },
    "--source": {"required": True, "help": "folder with the delivered Parquet files"},
    "--as-of": {"type": date.fromisoformat, "help": "leave out matches after this day"},
    "--scenario": {
        "choices": SCENARIOS,
        "default": ScoringConfig().scenario,
        "help": "weights of the team components",
    },
    "--details": {
        "action": "store_true",
        "help": "also publish the workings behind the scores",
    },
    "--teams-per-player": {
        "type": int,
        "default": 1,
        "help": "how many seated teams one player may be in",
    },
    "--earlier-run": {
        "help": "id of a gold run; by default one is built without the latest month"
    },
    "--profile": {
        "choices": PROFILES,
        "default": "development",
        "help": "which thresholds apply",
    },
    "--source-snapshot": {"help": "the sender's own snapshot of this release"},
    "--prior-snapshot": {"help": "snapshot of the release before"},
    "--peer-snapshot": {
        "action": "append",
        "default": [],
        "help": "a snapshot whose schemas must match",
    },
    "--snapshots": {
        "nargs": 2,
        "required": True,
        "metavar": ("LATER", "EARLIER"),
        "help": "snapshots of two releases",
    },
    "--strict": {"action": "store_true", "help": "close the gate on warnings too"},
}
_LAKE_OPTIONS = ("--output", "--release", "--database")
_GOLD_OPTIONS = ("--as-of", "--scenario", "--details")
_RULE_OPTIONS = (
    "--profile",
    "--source-snapshot",
    "--prior-snapshot",
    "--peer-snapshot",
    "--strict",
)


class Job(NamedTuple):
    """A CLI subcommand. ``fails_when`` is a SQL predicate; the check fails if any summary row matches it."""

    purpose: str
    run: Callable[[Lake, Namespace], DataFrame]
    options: tuple[str, ...] = ()
    fails_when: str = "false"


def _run_certify(lake: Lake, given: Namespace) -> DataFrame:
    baselines = Baselines(
        given.source_snapshot, given.prior_snapshot, given.peer_snapshot
    )
    return certify(lake, given.source, baselines, PROFILES[given.profile], given.strict)


def _run_gold(lake: Lake, given: Namespace) -> DataFrame:
    return build_gold(lake, given.as_of, ScoringConfig(given.scenario), given.details)


def _run_refresh(lake: Lake, given: Namespace) -> DataFrame:
    return refresh(
        lake, given.source, given.as_of, ScoringConfig(given.scenario), given.details
    )


def _run_inventory(lake: Lake, given: Namespace) -> DataFrame:
    return check_inventory(lake.spark, given.source)


def _run_diagnose(lake: Lake, given: Namespace) -> DataFrame:
    return diagnose_team_identity(lake, given.source)


def _run_roster(lake: Lake, given: Namespace) -> DataFrame:
    return publish_roster(lake, given.teams_per_player)


def _run_selection(lake: Lake, given: Namespace) -> DataFrame:
    return publish_selection_dashboards(lake, given.database).filter(
        f"status <> '{UNSELECTED_STATUS}'"
    )


def _run_replay(lake: Lake, given: Namespace) -> DataFrame:
    return publish_monthly_scorecards(lake, ScoringConfig(given.scenario))


def _run_reconcile(lake: Lake, given: Namespace) -> DataFrame:
    return reconcile_stored_layers(lake, given.database)


def _run_catalog(lake: Lake, given: Namespace) -> DataFrame:
    return collect_silver_object_stats(
        lake.spark.newSession(), publish_catalog(lake, given.database).database
    )


def _run_compare(lake: Lake, given: Namespace) -> DataFrame:
    return (
        compare_runs(lake, given.earlier_run)
        if given.earlier_run
        else compare_with_month_before(lake)
    )


def _run_deliver(lake: Lake, given: Namespace) -> DataFrame:
    return apply_delivery(lake, CleanRelease.from_folder(lake.spark, given.source))


def _run_turnover(lake: Lake, given: Namespace) -> DataFrame:
    return compare_snapshots(get_snapshot_store(lake).read())


def _run_compare_snapshots(lake: Lake, given: Namespace) -> DataFrame:
    return release_turnover(lake.spark, *given.snapshots)


def _run_history(lake: Lake, given: Namespace) -> DataFrame:
    return table_history(lake, given.database)


def _run_plausibility(lake: Lake, given: Namespace) -> DataFrame:
    return evidence_plausibility_profile(lake.spark, given.source, lake)


JOBS = {
    "inventory": Job(
        "check a delivery's files",
        _run_inventory,
        ("--source",),
        "status NOT IN ('OK', 'UNEXPECTED')",
    ),
    "certify": Job(
        "judge a delivery and apply the gate",
        _run_certify,
        ("--source", *_RULE_OPTIONS),
        "NOT gate_open",
    ),
    "bronze": Job(
        "load a delivery", lambda lake, given: ingest(lake, given.source), ("--source",)
    ),
    "silver": Job("conform the loaded tables", lambda lake, _: build_silver(lake)),
    "gold": Job("build the analytical products", _run_gold, _GOLD_OPTIONS),
    "refresh": Job(
        "run bronze, silver and gold", _run_refresh, ("--source", *_GOLD_OPTIONS)
    ),
    "catalog": Job(
        "publish the tables, logs and views in Spark's catalog", _run_catalog
    ),
    "deliver": Job(
        "add the latest delivery to the monthly facts, ratings and snapshots",
        _run_deliver,
        ("--source",),
    ),
    "turnover": Job("compare the deliveries' snapshots", _run_turnover),
    "compare": Job(
        "compare the latest gold run with an earlier one",
        _run_compare,
        ("--earlier-run",),
    ),
    "compare-snapshots": Job(
        "find lost keys",
        _run_compare_snapshots,
        ("--snapshots",),
        "key_status = 'FAIL'",
    ),
    "plausibility": Job(
        "measure whether a delivery looks credible", _run_plausibility, ("--source",)
    ),
    "audit-silver": Job(
        "audit the silver tables",
        lambda lake, _: audit_silver(lake),
        fails_when="finding = 'ERROR'",
    ),
    "audit-gold": Job(
        "audit the products",
        lambda lake, _: audit_gold(lake),
        fails_when="finding = 'ERROR' OR stale",
    ),
    "audit-ratings": Job(
        "check the ratings",
        lambda lake, _: audit_ratings(lake),
        fails_when="faulty_events > 0",
    ),
    "verify-gold": Job(
        "judge the stored products",
        lambda lake, _: verify_gold(lake, published_products(lake)),
    ),
    "rejects": Job(
        "sum the quarantined rows per rule", lambda lake, _: summarize_rules(lake)
    ),
    "reconcile": Job("follow the delivered rows through all layers", _run_reconcile),
    "selection": Job("show the seated teams with their risks", _run_selection),
    "models": Job(
        "train and backtest the outcome models", lambda lake, _: train_models(lake)
    ),
    "roster": Job(
        "fill all seats within a player limit",
        _run_roster,
        ("--teams-per-player",),
        "NOT roster_complete",
    ),
    "replay": Job(
        "rebuild the scorecards of every month's end", _run_replay, ("--scenario",)
    ),
    "diagnose": Job("trace lost team ids", _run_diagnose, ("--source",)),
    "history": Job(
        "show how each table's rows and columns changed from build to build",
        _run_history,
    ),
    "status": Job("list the finished runs", lambda lake, _: get_run_statuses(lake)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its summary and return the exit code: 0, :data:`JOB_FAILED` or :data:`CHECK_FAILED`."""
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        lake = Lake(build_session(), args.output, args.release)
        summary = job.run(lake, args)
        if args.database:
            publish_catalog(lake, args.database)
    except RallylakeError as error:
        log.error("%s", error)
        return JOB_FAILED
    summary.orderBy(*summary.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if summary.filter(job.fails_when).isEmpty() else CHECK_FAILED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rallylake")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.purpose)
        for option in (*_LAKE_OPTIONS, *job.options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
