"""CLI for the full pipeline, individual jobs, streaming queries and CSV utilities."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from fractions import Fraction
from typing import TypeVar

from pyspark.sql import DataFrame

from comeback.config import IMBALANCE_STRATEGIES, TUNING_METHODS, Switches
from comeback.jobs import (
    activity,
    audit,
    balancing,
    evaluation,
    feature_tables,
    incremental,
    ingestion,
    model_inputs,
    training,
)
from comeback.models.settings import Effort, TreeSettings
from comeback.operators.cleaning import clean_log
from comeback.operators.frames import union_all
from comeback.operators.sampling import FOLDS
from comeback.plans.prediction import RunConfig, predict_repeat_buyers
from comeback.plans.saved_run import SavedRun
from comeback.session import build_session
from comeback.sources import csv_files, delivery
from comeback.sources.tables import INPUT_TABLES
from comeback.sources.workspace import write_table
from comeback.streaming import inbox
from comeback.streaming.log_tables import LOG_TABLES
from comeback.streaming.scoring import scoring_sink

T = TypeVar("T")

_JOB_MODULES = (
    ingestion,
    audit,
    activity,
    feature_tables,
    model_inputs,
    balancing,
    training,
    evaluation,
    incremental,
)
_MIB = 1024 * 1024


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _settings_from_args(settings_cls: type[T], arguments: argparse.Namespace) -> T:
    """Build a settings dataclass from matching CLI options, using defaults for unset fields."""
    values = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in values.items() if value is not None}
    )


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session()
    config = RunConfig(
        _settings_from_args(Switches, arguments),
        _settings_from_args(TreeSettings, arguments),
        arguments.folds,
        _settings_from_args(Effort, arguments),
        arguments.keep_models,
    )
    paths = {
        table: path for table in INPUT_TABLES if (path := getattr(arguments, table))
    }
    paths |= csv_files.resolve_input_paths(
        spark, arguments.input, set(INPUT_TABLES) - set(paths)
    )
    result = predict_repeat_buyers(spark, paths, arguments.output, config)
    if arguments.publish:
        inputs, _ = csv_files.open_inputs(spark, paths)
        SavedRun(spark, arguments.output).publish(
            inputs, result.prepared, result.models
        )
    print(
        json.dumps(
            {"strategy": config.switches.tag, **result.report["metrics"]}, indent=2
        )
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _job(arguments: argparse.Namespace) -> None:
    job = get_all_jobs()[arguments.name]
    parameters = inspect.signature(job).parameters
    options = {}
    if "output_dir" in parameters:
        options["output_dir"] = arguments.output
    if "effort" in parameters:
        options["effort"] = _settings_from_args(Effort, arguments)
    result = job(build_session(), arguments.input, **options)
    if arguments.save_result:
        result = write_table(result, arguments.save_result)
    result.show(truncate=40)


def _stream(arguments: argparse.Namespace) -> None:
    spark = build_session()
    log_df = inbox.read_inbox(
        spark, arguments.inbox, "user_log", arguments.files_per_batch
    )
    sink = LOG_TABLES[arguments.table](spark, arguments.output).sink(clean_log(log_df))
    inbox.start(sink, arguments.output, arguments.every).awaitTermination()


def _score(arguments: argparse.Namespace) -> None:
    spark = build_session()
    pairs_df = inbox.read_inbox(
        spark, arguments.inbox, "test_pairs", arguments.files_per_batch
    )
    sink = scoring_sink(SavedRun(spark, arguments.run), pairs_df, arguments.output)
    inbox.start(sink, arguments.output, arguments.every).awaitTermination()


def _split(arguments: argparse.Namespace) -> None:
    df = csv_files.scan_csv_as_strings(build_session(), arguments.input)
    parts_df = csv_files.write_sized_csv(
        df, arguments.output, round(arguments.size_mib * _MIB)
    )
    parts_df.orderBy("file_name").show(truncate=False)


def _receive(arguments: argparse.Namespace) -> None:
    spark = build_session()
    dfs = (
        delivery.read_lines(spark, getattr(arguments, feed), feed)
        for feed in delivery.FEEDS
    )
    lines_df = write_table(union_all(dfs), f"{arguments.output}/csv_lines.parquet")
    delivery.delivery_report(lines_df).orderBy("feed", "file_name").show(truncate=False)


def _add_training_budget_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--tree-share", type=Fraction, help="share of all tree counts, like 1/100"
    )
    parser.add_argument(
        "--elimination-trees", type=int, help="trees per step of elimination"
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("learner")
    group.add_argument("--folds", type=int, default=FOLDS, help="default: %(default)s")
    for name in (
        "trees",
        "learning_rate",
        "leaves",
        "column_share",
        "row_share",
        "patience",
    ):
        default = getattr(TreeSettings, name)
        option = "--" + name.replace("_", "-")
        group.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )


def _add_switch_options(parser: argparse.ArgumentParser) -> None:
    choices = {
        "imbalance_strategy": IMBALANCE_STRATEGIES,
        "tuning_method": TUNING_METHODS,
    }
    group = parser.add_argument_group("switches")
    for field in fields(Switches):
        boolean_kwargs = {"action": argparse.BooleanOptionalAction}
        kwargs = (
            {"choices": choices[field.name]}
            if field.name in choices
            else boolean_kwargs
        )
        option = "--" + field.name.replace("_", "-")
        group.add_argument(
            option, default=field.default, help="default: %(default)s", **kwargs
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder in which Parquet files arrive")
    parser.add_argument(
        "output", help="folder for the table and its checkpoint; reuse it to resume"
    )
    parser.add_argument(
        "--every", help="such as '1 minute' (default: stop once caught up)"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="comeback", description="Repeat-purchase analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_command("run", _run, "predict a repeat purchase for every test pair")
    run.add_argument(
        "input", help="folder with user_log, user_info, train_pairs and test_pairs"
    )
    run.add_argument(
        "output", help="new folder for matrices, predictions and the report"
    )
    run.add_argument(
        "--publish", action="store_true", help="also store all that 'score' needs"
    )
    run.add_argument(
        "--keep-models", action="store_true", help="write each pass's fold models"
    )
    for table in INPUT_TABLES:
        run.add_argument(
            "--" + table.replace("_", "-"), metavar="PATH", help="if it is elsewhere"
        )
    _add_model_options(run)
    _add_training_budget_options(run)
    _add_switch_options(run)

    add_command("jobs", _list_jobs, "list the single jobs")
    job = add_command("job", _job, "run a single job and show its first rows")
    job.add_argument("name", choices=get_all_jobs(), metavar="name")
    job.add_argument("input", help="folder with the Parquet tables")
    job.add_argument("--output", help="folder for what the job itself writes")
    job.add_argument(
        "--save-result", metavar="PATH", help="write the returned rows as Parquet"
    )
    _add_training_budget_options(job)

    stream = add_command(
        "stream", _stream, "keep a table current while log files arrive"
    )
    stream.add_argument("table", choices=LOG_TABLES)
    _add_stream_options(stream)

    score = add_command("score", _score, "score pairs as their files arrive")
    score.add_argument("run", help="output folder of 'run --publish'")
    _add_stream_options(score)

    split = add_command("split", _split, "rewrite a large CSV file as headed parts")
    split.add_argument("input", help="headed CSV file or folder")
    split.add_argument("output", help="new folder for the parts")
    split.add_argument(
        "--size-mib", type=float, default=csv_files.TARGET_FILE_BYTES / _MIB
    )

    receive = add_command(
        "receive", _receive, "store raw CSV files as csv_lines and validate them"
    )
    receive.add_argument("output", help="folder that gets csv_lines.parquet")
    for feed in delivery.FEEDS:
        receive.add_argument(
            "--" + feed.replace("_", "-"), required=True, metavar="GLOB"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    arguments.handler(arguments)
