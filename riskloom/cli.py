"""The command line: `python -m riskloom <command>`, or the same arguments through `spark-submit`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskloom.jobs import (
    drift,
    exploration,
    features,
    ingest,
    rescoring,
    training,
    workflow,
)
from riskloom.learning.trees import BoostSplitSelector
from riskloom.runtime import build_session
from riskloom.sources import files
from riskloom.sources.csv_lines import read_lines
from riskloom.sources.extracts import ExtractError, read_extract
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.tables import FORMATS
from riskloom.streaming import card_refresh, histories, scoring
from riskloom.streaming.sink import Feed

log = logging.getLogger(__name__)

EXTRACT_DIR_HELP = "folder of the extracts, each a Parquet table or a headed CSV file"
LABEL_DIR_HELP = "folder of the label table `target`, or else of the train applications"
FEATURE_DIR_HELP = "folder of the feature tables"
SCORE_DIR_HELP = "folder for the score file"
STATE_DIR_HELP = "folder of all that the feature jobs and training learn, which is what `score` needs"


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except (
        ExtractError,
        rescoring.StateError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(f"riskloom: {error}") from error


def run(spark: SparkSession, options: Namespace) -> None:
    """Go from raw extracts to the score file, skipping whatever an earlier run finished."""
    folders = options.input, options.features, options.output
    workflow.run_all(
        spark,
        *folders,
        options.format,
        options.stop_after,
        _build_selector(options),
        options.state,
    )


def build_features(spark: SparkSession, options: Namespace) -> None:
    """Run one feature job, replacing its tables."""
    job = features.FEATURE_JOBS[options.job]
    job.run(
        spark,
        options.input,
        options.output,
        options.format,
        options.labels,
        options.state,
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and cross-validate on the written feature tables, and score the test applicants."""
    folders = options.input, options.features, options.output
    training.train_and_score(
        spark, *folders, options.format, _build_selector(options), options.state
    )


def score(spark: SparkSession, options: Namespace) -> None:
    """Score applications from raw extracts and a saved state, without labels and without fitting anything."""
    rescoring.score_deliveries(
        spark, options.state, options.input, options.output, options.deliveries
    )


def report_drift(spark: SparkSession, options: Namespace) -> None:
    """Measure for every feature how far the test applicants differ from the train applicants."""
    drift.report_drift(spark, options.input, options.output, options.format)


def load_files(spark: SparkSession, options: Namespace) -> None:
    """Load delivered application CSV files into a typed table, and bad lines into a quarantine table."""
    ingest.ingest_applications(read_lines(spark, options.input), options.output)


def explore(spark: SparkSession, options: Namespace) -> None:
    """Write the tables that profile the monthly loan reports and summarise them per applicant."""
    exploration.explore_pos(spark, options.input, options.output, options.format)


def merge_cards(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of card statements into the stored card features."""
    statements = read_extract(spark, options.input, "credit_card_balance")
    merged = card_refresh.merge_statement_batch(
        statements, options.output, options.delivery
    )
    log.info(
        "Delivery %s %s",
        options.delivery,
        "is merged" if merged else "had been merged before",
    )


def track_payments(spark: SparkSession, options: Namespace) -> None:
    """Keep each applicant's payment statistics current."""
    histories.track_payments(spark, _build_feed(options)).awaitTermination()


def track_loans(spark: SparkSession, options: Namespace) -> None:
    """Keep each loan's latest state current."""
    histories.track_loan_states(spark, _build_feed(options)).awaitTermination()


def track_bureau(spark: SparkSession, options: Namespace) -> None:
    """Keep each applicant's repayment record at other lenders current."""
    credits = read_extract(spark, options.input, "bureau")
    histories.track_bureau_statuses(
        spark, _build_feed(options), credits
    ).awaitTermination()


def score_arrivals(spark: SparkSession, options: Namespace) -> None:
    """Score applications as they arrive. The first run fits and saves the model."""
    store = scoring.ModelStore(spark, files.join(options.output, "model"))
    store.prepare(options.input)
    scoring.score_applications(spark, _build_feed(options), store).awaitTermination()


def _build_selector(options: Namespace) -> BoostSplitSelector:
    return BoostSplitSelector(APPLICANT_ID, LABEL, trees=options.trees)


def _build_feed(options: Namespace) -> Feed:
    return Feed(options.inbox, options.output, options.max_files, options.interval)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskloom", description="Credit-risk features and default scores on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if it is not set by spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[SparkSession, Namespace], None], **required: str
    ) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for name, meaning in required.items():
            own.add_argument(f"--{name}", required=True, help=meaning)
        return own

    whole_run = add(
        run, input=EXTRACT_DIR_HELP, features=FEATURE_DIR_HELP, output=SCORE_DIR_HELP
    )
    whole_run.add_argument(
        "--stop-after", choices=workflow.STEPS, default=workflow.TRAINING
    )
    one_job = add(build_features, input=EXTRACT_DIR_HELP, output=FEATURE_DIR_HELP)
    one_job.add_argument("job", choices=features.FEATURE_JOBS)
    one_job.add_argument(
        "--labels", help=f"{LABEL_DIR_HELP}, if that is not the input folder"
    )
    trainer = add(
        train, input=LABEL_DIR_HELP, features=FEATURE_DIR_HELP, output=SCORE_DIR_HELP
    )
    for own in (whole_run, one_job, trainer):
        own.add_argument("--state", help=STATE_DIR_HELP)
    for own in (whole_run, trainer):
        own.add_argument(
            "--trees",
            type=int,
            default=BoostSplitSelector.trees,
            help="trees that select features",
        )
    scorer = add(
        score, state=STATE_DIR_HELP, input=EXTRACT_DIR_HELP, output=SCORE_DIR_HELP
    )
    scorer.add_argument(
        "--deliveries",
        nargs="+",
        default=["application_test"],
        help="extracts of the applications",
    )
    explorer = add(explore, input=EXTRACT_DIR_HELP, output="folder for the tables")
    drifter = add(
        report_drift, input=EXTRACT_DIR_HELP, output="folder for the two tables"
    )
    for own in (whole_run, one_job, trainer, explorer, drifter):
        own.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="file format of the tables",
        )

    add(
        load_files,
        input="folder of the delivered CSV files",
        output="folder for the two tables",
    )
    add(
        merge_cards,
        input="folder of the delivery",
        output="folder of the stored table",
        delivery="its unique name",
    )

    stream = {
        "inbox": "folder in which Parquet files arrive",
        "output": "folder of the stored table and checkpoint",
    }
    for own in (
        add(track_payments, **stream),
        add(track_loans, **stream),
        add(track_bureau, input=EXTRACT_DIR_HELP, **stream),
        add(score_arrivals, input=EXTRACT_DIR_HELP, **stream),
    ):
        own.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "1 minute"',
        )
        own.add_argument(
            "--max-files", type=int, help="most files to take in one batch"
        )
    return parser
