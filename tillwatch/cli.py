"""Command-line interface. Each subcommand runs a job and exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.jobs import (
    batch_layer,
    destination_counts,
    ingest,
    landing,
    reconcile,
    rehearsal,
    replay,
    serving,
)
from tillwatch.models.training import BoostingParams
from tillwatch.queries import all_queries, run_query
from tillwatch.session import start_session
from tillwatch.sources import topic as topics
from tillwatch.sources.datasets import SPEED_SCORES, VERDICTS
from tillwatch.streaming import intake, monitors, recency, verdicts
from tillwatch.streaming.ground_truth import ground_truth_keeper
from tillwatch.streaming.landing import lander
from tillwatch.streaming.runner import run_available_now, start_with_interval
from tillwatch.streaming.scorer import scorer

COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_files,
    "ingest-exports": ingest.ingest_exports,
    "build-ledger": ingest.build_ledger,
    "replay": replay.replay_ledger,
    "score": scorer,
    "land": landing.land,
    "land-by-day": landing.land_by_day,
    "land-stream": lander,
    "import-scores": landing.import_scores,
    "repair": landing.repair,
    "compact": landing.compact,
    "history": landing.load_history,
    "features": batch_layer.publish_features,
    "train": batch_layer.train_for_serving,
    "validate": batch_layer.validate,
    "backtest-leaky": batch_layer.backtest_leaky_model,
    "train-and-serve": serving.train_and_serve,
    "retrain": batch_layer.retrain,
    "retrain-with-verdicts": batch_layer.retrain_with_verdicts,
    "backfill": batch_layer.backfill_scores,
    "refresh-counts": destination_counts.refresh_counts,
    "reconcile": reconcile.reconcile,
    "reconcile-one-to-one": reconcile.reconcile_one_to_one,
    "report": reconcile.summarize,
    "route-messages": intake.validator,
    "dedupe-messages": intake.deduplicator,
    "count-with-expiry": recency.expiring_counter,
    "track-velocity": recency.velocity_tracker,
    "keep-labels": verdicts.label_keeper,
    "labels": verdicts.read_labels,
    "join-verdicts": verdicts.verdict_joiner,
    "joined-verdicts": verdicts.read_joined,
    "keep-ground-truth": ground_truth_keeper,
    "watch-rate": monitors.message_rate_monitor,
    "watch-volume": monitors.hourly_volume_monitor,
    "watch-destinations": monitors.destination_volume_monitor,
    "watch-latency": monitors.latency_monitor,
    "windows": monitors.read_windows,
    "rehearse": rehearsal.rehearse,
    "soak": rehearsal.soak,
    "query": run_query,
}

# Readers for DataFrame parameters. Each loads the location passed in the corresponding option.
_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "history": lambda spark, location: destination_counts.get_counts_table(
        spark, location
    ).read(),
    "messages": topics.read_stream,
    "scores": SPEED_SCORES.stream_at,
    "verdicts": VERDICTS.stream_at,
}

# Help text is keyed by parameter name, since a name has the same meaning in every job.
_OPTION_HELP = {
    "source": "where the input lies",
    "ledger": "the table of labelled transactions",
    "topic": "the transaction topic: kafka://host:port/name or a folder",
    "messages": "the transaction topic: kafka://host:port/name or a folder",
    "alerts": "the topic for flagged transactions",
    "verdicts": "where the verdicts lie",
    "scores": "a folder that only receives new scored records, such as the scorer's table",
    "staging": "the folder of hourly JSON files between scoring and landing",
    "table": "the table to write or look after",
    "speed_table": "the table of the stream's scores",
    "batch_table": "the table of the batch layer's scores",
    "warehouse": "the folder under which published tables are kept",
    "location": "the folder of the destination counts",
    "history": "a folder kept by refresh-counts, from which the stream's counts start",
    "output": "the stream's output table",
    "quarantine": "the table for unreadable lines",
    "dead_letters": "the table for unusable messages",
    "off_time": "the table for messages that are late or stamped ahead",
    "checkpoint": "the folder for the stream's position and state; give it again to resume",
    "workspace": "an unused folder for everything the run writes",
    "models": "the model store",
    "model_no": "the stored model to score with",
    "old_model_no": "the stored model to compare with",
    "speed_model_no": "the stored model for the stream",
    "batch_model_no": "the stored model for the batch layer",
    "trees": "the number of trees",
    "depth": "the most splits from a tree's root to a leaf",
    "rate": "the learning rate",
    "seed": "the random seed",
    "min_leaf_frauds": "a leaf weighs at least as much as this many frauds",
    "min_split_gain": "a split gains at least this much, divided by the number of frauds",
    "extra_fields": "how many fields follow the label in each line",
    "start_step": "the first step to send",
    "limit": "the most messages to send",
    "max_idle": "after how long without a message a count starts over",
    "lookback": "how far back a sender's messages count as recent",
    "state_shards": "how many rows of state the accounts share; a checkpoint keeps its first",
    "max_wait": "how long after a transaction its verdict may come",
    "duration": "how long to keep sending",
    "waves": "in how many parts the ledger is sent",
    "period": "how much of the sending one row of the report covers",
    "name": "one of the queries listed below",
    "data_dir": "the folder of Parquet tables",
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)

    spark = start_session(f"tillwatch {args.command}", dict(args.conf))
    job = COMMANDS[args.command]
    parameters = inspect.signature(job).parameters
    result = job(
        **{
            name: _resolve_argument(spark, args, parameters[name])
            for name in parameters
        }
    )
    _handle_result(result, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch",
        description="Payment fraud scoring, retraining and reconciliation.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_option(subparser, parameter)
        if signature.return_annotation is DataStreamWriter:
            subparser.add_argument(
                "--follow", action="store_true", help="keep waiting for input"
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-to", help="write the whole result to a new Parquet folder"
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
    query_help = (
        f"  {name}: {_get_doc_summary(query)}"
        for name, query in sorted(all_queries().items())
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    required = parameter.default is parameter.empty
    if param_type is BoostingParams:
        for field in fields(BoostingParams):
            name = field.name
            default = getattr(parameter.default, field.name)
            parser.add_argument(
                _format_flag(name),
                type=field.type,
                default=default,
                help=_format_help(name, default),
            )
    elif param_type is not SparkSession:
        default = None if required else parameter.default
        parser.add_argument(
            _format_flag(parameter.name),
            type={int: int, timedelta: _parse_minutes}.get(param_type, str),
            metavar="MINUTES" if param_type is timedelta else None,
            required=required,
            default=default,
            help=_format_help(parameter.name, default),
        )


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
):
    param_type, arg_values = _get_parameter_type(parameter), vars(args)
    if param_type is SparkSession:
        return spark
    if param_type is BoostingParams:
        return BoostingParams(
            *(arg_values[field.name] for field in fields(BoostingParams))
        )
    if param_type is DataFrame and arg_values[parameter.name] is not None:
        return _READERS[parameter.name](spark, arg_values[parameter.name])
    return arg_values[parameter.name]


def _handle_result(result: object, args: argparse.Namespace) -> None:
    match result:
        case DataStreamWriter() if args.follow:
            start_with_interval(result).awaitTermination()
        case DataStreamWriter():
            run_available_now(result)
        case DataFrame() if args.save_to:
            result.write.parquet(args.save_to)
        case DataFrame():
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
        case _:
            print(result)


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type without ``| None``."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)


def _get_doc_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _format_help(name: str, default: object) -> str:
    return _OPTION_HELP[name] + ("" if default is None else f" (default: {default})")


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
