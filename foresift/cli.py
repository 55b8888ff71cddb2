"""Command-line interface: ``python -m foresift --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foresift import plans
from foresift.plans.budgets.forecast import BudgetForecast
from foresift.plans.budgets.overruns import CostRegression
from foresift.plans.credit.applicants import Applicants
from foresift.plans.credit.score_bands import ScoreBands
from foresift.plans.credit.scoring import CreditScoring
from foresift.plans.digits.learning_curve import LearningCurve
from foresift.plans.digits.recognition import DigitRecognition
from foresift.plans.digits.structure import DigitStructure
from foresift.plans.job import Job
from foresift.plans.leads.inputs import KEY, TARGET, LeadFiles, load_leads_and_events
from foresift.plans.leads.logistic import LeadLogistic, LeadTreeMatrix
from foresift.plans.leads.ranking import LeadRanking, rank_leads
from foresift.plans.leads.stopping import LeadStopping
from foresift.plans.leads.trees import LeadTrees
from foresift.plans.pharmacy.catalog import Catalog
from foresift.plans.pharmacy.comparison import PriceComparison
from foresift.plans.pharmacy.matching import ProductMatching
from foresift.plans.pharmacy.price_levels import PriceLevels
from foresift.plans.planning.maturity import Maturity
from foresift.plans.planning.portfolio import Portfolio
from foresift.plans.quality.profiles import InputProfile
from foresift.plans.salaries.forecast import SalaryForecast
from foresift.plans.salaries.series import SalaryStore
from foresift.plans.settings import describe_settings, parse_settings
from foresift.plans.texts.contexts import Contexts
from foresift.plans.texts.recipes import RecipeTopics
from foresift.session import build_session
from foresift.sources.scores import check_scores, read_scores
from foresift.sources.tables import LEAD_EVENTS, LEADS, SALARY_REPORTS
from foresift.streaming.files import read_parquet_stream
from foresift.streaming.lead_activity import LeadActivityStream
from foresift.streaming.lead_scoring import LeadScoringStream

logger = logging.getLogger(__name__)

JOBS: dict[str, type[Job]] = {
    "lead-files": LeadFiles,
    "lead-ranking": LeadRanking,
    "lead-stopping": LeadStopping,
    "lead-logistic": LeadLogistic,
    "lead-tree-matrix": LeadTreeMatrix,
    "lead-trees": LeadTrees,
    "catalog": Catalog,
    "price-comparison": PriceComparison,
    "price-levels": PriceLevels,
    "product-matching": ProductMatching,
    "budget-forecast": BudgetForecast,
    "cost-regression": CostRegression,
    "salary-forecast": SalaryForecast,
    "applicants": Applicants,
    "credit-scoring": CreditScoring,
    "score-bands": ScoreBands,
    "portfolio": Portfolio,
    "maturity": Maturity,
    "digit-recognition": DigitRecognition,
    "digit-structure": DigitStructure,
    "learning-curve": LearningCurve,
    "recipe-topics": RecipeTopics,
    "contexts": Contexts,
    "input-profile": InputProfile,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the functions under ``plans`` that take a session and a data folder and return a DataFrame."""
    signature = {"spark": "SparkSession", "folder": "str", "return": "DataFrame"}
    modules = (
        importlib.import_module(mod.name)
        for mod in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: function
        for name, function in functions
        if function.__annotations__ == signature
    }


def describe_jobs() -> str:
    """Format a list of all jobs with their settings and outputs."""
    lines = []
    for name, job in JOBS.items():
        lines.append(f"{name}: {job.__doc__.splitlines()[0]}")
        lines += [
            f"    --set {setting}={default}"
            for setting, default in describe_settings(job).items()
        ]
        lines += [
            f"    {output}: {getattr(job, output).__doc__.splitlines()[0]}"
            for output in job.output_names()
        ]
    return "\n".join(lines).replace("``", "")


def describe_queries() -> str:
    """Format a list of all queries with their one-line descriptions."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data folder and write its result as a Parquet table."""
    discover_queries()[args.query](spark, args.data).write.parquet(args.out)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data folder and write its outputs as Parquet tables."""
    job = JOBS[args.job]
    job.load(spark, args.data, **parse_settings(job, args.set)).write(
        args.out, args.only, resume=args.resume
    )


def _rank_leads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the unlabelled leads and write a validated score file."""
    rank_leads(
        spark,
        args.data,
        args.out,
        validate=args.validate,
        **parse_settings(LeadRanking, args.set),
    )


def _check_scores(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate a score file against the unlabelled leads; exit with status 1 on failure."""
    expected = load_leads_and_events(spark, args.data)[0].filter(f"{TARGET} IS NULL")
    result = check_scores(read_scores(spark, args.scores, KEY), expected, KEY).first()
    print(result.asDict())
    return int(not result.passed)


def _load_salaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load salary reports from a data folder into a salary store."""
    is_new = SalaryStore(spark, args.store).load(SALARY_REPORTS.load(spark, args.data))
    logger.info("The batch was %s", "stored" if is_new else "in the store already")


def _follow_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update lead activity counts from incoming event files."""
    events = read_parquet_stream(spark, LEAD_EVENTS, args.inbox, args.files_per_batch)
    LeadActivityStream(spark, args.store).follow(
        events, LEADS.load(spark, args.data), args.every
    ).awaitTermination()


def _fit_scorer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the scoring model used by follow-leads."""
    LeadScoringStream(spark, args.store).fit(LEADS.load(spark, args.data))


def _follow_leads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score incoming lead files with the saved model."""
    leads = read_parquet_stream(spark, LEADS, args.inbox, args.files_per_batch)
    LeadScoringStream(spark, args.store).follow(leads, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "job": {
            "choices": JOBS,
            "metavar": "job",
            "help": "one of the names that 'jobs' lists",
        },
        "query": {
            "choices": discover_queries(),
            "metavar": "query",
            "help": "one of the names that 'queries' lists",
        },
        "data": {"help": "folder with the input tables"},
        "out": {"help": "where to write; nothing that is there already is replaced"},
        "scores": {"help": "CSV file or folder of lead_id and score"},
        "store": {"help": "folder that keeps the results between runs"},
        "inbox": {"help": "folder in which Parquet files arrive"},
        "--only": {
            "nargs": "+",
            "default": [],
            "metavar": "OUTPUT",
            "help": "write just these outputs",
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "change a setting of the job",
        },
        "--resume": {
            "action": "store_true",
            "help": "skip the outputs that an earlier run has finished",
        },
        "--validate": {
            "action": "store_true",
            "help": "first measure the ranking on the last labelled days",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, such as '1 minute'; default: catch up and stop",
        },
        "--files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": "most files in one batch",
        },
    }
    commands = {
        "run": (_run, "job data out --only --set --resume"),
        "query": (_query, "query data out"),
        "rank-leads": (_rank_leads, "data out --validate --set"),
        "check-scores": (_check_scores, "data scores"),
        "load-salaries": (_load_salaries, "data store"),
        "follow-events": (_follow_events, "data inbox store --every --files-per-batch"),
        "fit-scorer": (_fit_scorer, "data store"),
        "follow-leads": (_follow_leads, "inbox store --every --files-per-batch"),
    }
    parser = argparse.ArgumentParser(
        prog="foresift", description="Rankings, matches, forecasts and decisions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs with their settings and outputs.")
    subparsers.add_parser("queries", help="List the single queries.")
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **arguments[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if describe := {"jobs": describe_jobs, "queries": describe_queries}.get(
        args.command
    ):
        print(describe())
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foresift").setLevel(logging.INFO)
    return args.action(SparkSession.getActiveSession() or build_session(), args) or 0
