"""Command-line interface: ``python -m tallyflow {produce,consume,export,run,jobs}``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tallyflow import settings
from tallyflow.consumer import LATE_ROWS, Consumer, ConsumerSettings
from tallyflow.plans.catalog import JOBS, REPLAYS, REPORTS
from tallyflow.plans.streams.replays import replay_into
from tallyflow.producer import ProducerSettings, produce
from tallyflow.storage import temporary_tables

_FILES_HELP = "JSON settings files; later ones override earlier ones"
# Disable the Spark UI and DataFrame debugging unless overridden in the settings. Debugging captures the call site
# of every column expression, which costs more than building the expression.
SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Invalid settings return exit code 2 before Spark starts; other errors propagate."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except settings.SettingsError as error:
        print(f"Bad settings: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyflow", description="Analytics on Spark for payment transactions."
    )
    subparsers = parser.add_subparsers(required=True)

    producer = subparsers.add_parser(
        "produce", help="publish the outbox tables as JSON messages"
    )
    producer.add_argument("settings", nargs="+", help=_FILES_HELP)
    producer.set_defaults(command=_run_producer)

    consumer = subparsers.add_parser(
        "consume", help="stream a source into one or more outputs"
    )
    consumer.add_argument("settings", nargs="+", help=_FILES_HELP)
    consumer.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once the present input is worked off",
    )
    consumer.set_defaults(command=_run_consumer)

    exporter = subparsers.add_parser(
        "export", help="copy what one of the consumer's outputs holds to plain Parquet"
    )
    exporter.add_argument(
        "output", help=f"the output's name in the settings, or {LATE_ROWS}"
    )
    exporter.add_argument("output_dir", help="a folder that does not exist yet")
    exporter.add_argument("settings", nargs="+", help=_FILES_HELP)
    exporter.set_defaults(command=_export)

    runner = subparsers.add_parser("run", help="run one job over a folder of tables")
    runner.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the jobs command lists"
    )
    runner.add_argument("data_dir", help="the folder with the input tables")
    runner.add_argument("output_dir", help="where the result goes")
    runner.add_argument(
        "settings", nargs="*", help="JSON files with the job's other arguments"
    )
    runner.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_producer(arguments: argparse.Namespace) -> None:
    spark_conf, config = _load_config(arguments.settings)
    producer_settings = ProducerSettings.parse(config)
    produce(_get_spark_session("producer", spark_conf), producer_settings)


def _run_consumer(arguments: argparse.Namespace) -> None:
    spark_conf, config = _load_config(arguments.settings)
    consumer_settings = ConsumerSettings.parse(config)
    Consumer(_get_spark_session("consumer", spark_conf), consumer_settings).run(
        arguments.until_caught_up
    )


def _export(arguments: argparse.Namespace) -> None:
    spark_conf, config = _load_config(arguments.settings)
    consumer_settings = ConsumerSettings.parse(config)
    if arguments.output not in (*consumer_settings.outputs, LATE_ROWS):
        raise settings.SettingsError(f"outputs: there is no {arguments.output}")
    consumer = Consumer(_get_spark_session("export", spark_conf), consumer_settings)
    if (job := consumer.jobs.get(arguments.output, consumer.sequencer)) is None:
        raise settings.SettingsError("outputs: none of them sets late rows aside")
    job.read().write.parquet(arguments.output_dir)


def _run_job(arguments: argparse.Namespace) -> None:
    spark_conf, config = _load_config(arguments.settings)
    name = arguments.job
    injected_params = ("spark", "data_dir", "output_dir", "outputs", "records")
    options = settings.parse_kwargs(
        replay_into if name in REPLAYS else JOBS[name], config, name, injected_params
    )
    spark = _get_spark_session(name, spark_conf)
    with temporary_tables():
        if name in REPORTS:
            JOBS[name](spark, arguments.data_dir, **options).write.parquet(
                arguments.output_dir
            )
        else:
            JOBS[name](
                spark, arguments.data_dir, output_dir=arguments.output_dir, **options
            )


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _load_config(paths: Sequence[str]) -> tuple[Mapping[str, Any], dict[str, Any]]:
    """Load the settings files and return the Spark configuration and the remaining settings."""
    config = settings.load(paths)
    return settings.expect_object(config.pop("spark", {}), "spark"), config


def _get_spark_session(name: str, spark_conf: Mapping[str, Any]) -> SparkSession:
    builder = SparkSession.builder.appName(f"tallyflow {name}")
    return builder.config(map={**SPARK_DEFAULTS, **spark_conf}).getOrCreate()
