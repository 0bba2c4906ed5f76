"""Run a batch job, a stream, a report or a model on the given tables."""

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailtrail.commands import COMMANDS
from mailtrail.functions.signing import OLD_SECRET_ENV_VAR, SECRET_ENV_VAR, SigningKey
from mailtrail.functions.times import to_utc
from mailtrail.plans.results import JobResult
from mailtrail.session import job_session
from mailtrail.sources.database import Database
from mailtrail.sources.readers import FORMAT_OPTIONS, SchemaMismatchError, read_table
from mailtrail.sources.store import TableStore
from mailtrail.streaming.runner import Stream

# Maps each DataFrame parameter name to its input table.
_TABLE_NAMES = {
    "statuses": "email_statuses",
    "queue": "email_queue",
    "events": "email_events",
    "members": "campaign_members",
    "opt_outs": "unsubscribes",
    "deliveries": "webhook_deliveries",
    "messages": "event_messages",
    "envelopes": "message_batches",
    "requests": "unsubscribe_requests",
    "erasures": "erasure_requests",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mailtrail").setLevel(logging.INFO)

    handler = COMMANDS[options.group][options.command]
    parameters = inspect.signature(handler).parameters.values()
    for env_var in (
        _get_secret_env_var(p.name) for p in parameters if p.annotation is SigningKey
    ):
        if not os.environ.get(env_var):
            parser.error(f"set {env_var} to the provider's signing secret")

    spark = job_session(f"mailtrail {options.group} {options.command}")
    result = handler(
        **{p.name: _resolve_argument(spark, p, options) for p in parameters}
    )
    if isinstance(result, JobResult):
        print(json.dumps(result.summary, default=str))
    elif isinstance(result, DataFrame):
        table = TableStore(spark, options.output).versioned(
            options.command.replace("-", "_")
        )
        row_count = table.publish(result).count()
        print(json.dumps({"rows": row_count, "path": table.latest_path()}))
    else:
        _await_streams(result if isinstance(result, list) else [result])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailtrail", description=__doc__)
    group_parsers = parser.add_subparsers(dest="group", required=True)
    for group, handlers in COMMANDS.items():
        command_parsers = group_parsers.add_parser(group).add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, handler in handlers.items():
            doc = inspect.getdoc(handler)
            subparser = command_parsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_options(subparser, handler)
    return parser


def _add_options(parser: argparse.ArgumentParser, handler: Callable) -> None:
    signature = inspect.signature(handler)
    for name, parameter in signature.parameters.items():
        flag = "--" + name.replace("_", "-")
        param_type = parameter.annotation
        if param_type in (DataFrame, Stream):
            parser.add_argument(
                flag, required=True, metavar="PATH", help=_TABLE_NAMES[name]
            )
            parser.add_argument(
                f"{flag}-format", choices=FORMAT_OPTIONS, default="parquet"
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type not in (SparkSession, SigningKey, Database):
            _add_value_option(parser, flag, parameter)
    if any(
        parameter.annotation == Stream for parameter in signature.parameters.values()
    ):
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
    if (
        signature.return_annotation is DataFrame
        and "output" not in signature.parameters
    ):
        parser.add_argument("--output", required=True)


def _add_value_option(
    parser: argparse.ArgumentParser, flag: str, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = iso_time if param_type is datetime else param_type
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        help_text = "default: %(default)s"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def iso_time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _get_secret_env_var(parameter: str) -> str:
    return OLD_SECRET_ENV_VAR if parameter == "old_key" else SECRET_ENV_VAR


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    """Resolve the value to pass for a command parameter.

    Secrets are read from the environment because command-line arguments are visible to other users.
    """
    name, param_type, cli_args = parameter.name, parameter.annotation, vars(options)
    if param_type is SparkSession:
        return spark
    if param_type is SigningKey:
        return SigningKey.from_secret(os.environ[_get_secret_env_var(name)])
    if param_type is Database:
        return Database.from_settings(spark)
    if param_type not in (DataFrame, Stream):
        return cli_args[name]
    table = _TABLE_NAMES[name]
    path = cli_args[name]
    file_format = cli_args[f"{name}_format"]
    streaming = param_type == Stream
    max_files = options.files_per_batch if streaming else None
    read_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    try:
        return read_table(spark, table, path, file_format, streaming, read_options)
    except SchemaMismatchError as error:
        raise SystemExit(f"mailtrail: {error}") from None


def _await_streams(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            # Poll in Python instead of blocking in the JVM so that Ctrl-C is handled cleanly.
            time.sleep(0.5)
            for terminated in [query for query in running if not query.isActive]:
                terminated.awaitTermination()
                running.remove(terminated)
    except KeyboardInterrupt:
        raise SystemExit("mailtrail: stopped; the same command resumes") from None
    finally:
        for query in queries:
            query.stop()
