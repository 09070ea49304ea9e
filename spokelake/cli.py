"""The command line. A command exits with a status other than 0 if it fails."""

import argparse
import inspect
import shlex
import sys
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spokelake import commands
from spokelake.analyses import ANALYSES, get_default_options
from spokelake.days import DAY_OFFSET, parse_day
from spokelake.models.storage import MODELS
from spokelake.plans.compaction import ROWS_PER_FILE
from spokelake.plans.loads import MAX_CONCURRENT_RUNS
from spokelake.ready_made import get_all_queries
from spokelake.schema import PARTITION_NAMES
from spokelake.session import build_session
from spokelake.sources.partitioned import UnfinishedRewriteError
from spokelake.sources.scratch import working_scope


class Parser(argparse.ArgumentParser):
    """Reads an argument ``@FILE`` as a file of further arguments."""

    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        """Split a line at its unquoted spaces. A line that begins with ``#`` is a comment."""
        try:
            return [] if arg_line.lstrip().startswith("#") else shlex.split(arg_line)
        except ValueError as error:
            self.error(f"{error} in the argument line {arg_line!r}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_description(args.name) if args.name else _format_overview())
        return 0
    try:
        with working_scope():
            args.run(build_session(args.master, dict(args.conf)), args)
    except (ValueError, OSError, PySparkException, UnfinishedRewriteError) as error:
        reason = str(error)
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage()
    else:
        return 0
    print(f"spokelake {args.command}: {reason}", file=sys.stderr)
    return 1


def build_parser() -> Parser:
    """Declare the commands and their arguments."""
    parser = Parser(
        prog="spokelake",
        description="Load, maintain and analyse bike-hire trips.",
        epilog="@FILE stands for the arguments written in that file.",
        fromfile_prefix_chars="@",
    )
    choices = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def command(run: Callable, *argument_groups: Callable[[Parser], None]) -> Parser:
        name = run.__name__.replace("_", "-")
        purpose = inspect.getdoc(run)
        own = choices.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(run=run)
        for add_arguments in (*argument_groups, _session):
            add_arguments(own)
        return own

    load = command(commands.load, _loader)
    load.add_argument("run_dates", metavar="RUN_DATE", type=_day, nargs="+")
    load.add_argument(
        "--at-once", type=int, default=MAX_CONCURRENT_RUNS, help="runs at a time"
    )
    backfill = command(commands.backfill, _loader, _run_range)
    backfill.add_argument(
        "--undo-name", help="keep what is replaced, for 'undo' with this name"
    )
    undo = command(commands.undo, _dataset)
    undo.add_argument("name", help="the backfill's --undo-name")
    undo.add_argument("--table", help="external table to register afterwards")
    command(commands.catch_up, _loader, _run_range)
    retry = command(commands.retry, _loader)
    retry.add_argument(
        "--run-log", required=True, help="Parquet table of the runs' attempts"
    )
    command(commands.refresh, _loader)
    command(commands.reconcile, _source, _dataset)
    validate = command(commands.validate, _source, _dataset, _layout)
    validate.add_argument(
        "--quarantine", required=True, help="folder for the rejected rows"
    )
    validate.add_argument(
        "--first-day", type=_day, required=True, help="first day of service"
    )
    validate.add_argument(
        "--replace-all", action="store_true", help="even if the dataset exists"
    )
    command(commands.merge_changes, _source, _dataset, _id_index)
    command(commands.merge_late, _source, _dataset, _id_index)
    archive = command(commands.archive, _dataset)
    archive.add_argument("cut_off", metavar="CUT_OFF_DATE", type=_day)
    archive.add_argument(
        "--archive", required=True, help="root folder of the monthly archive"
    )
    archive.add_argument(
        "--view", help="name to register for dataset and archive together"
    )
    compact = command(commands.compact, _dataset, _some_days)
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    command(commands.curate, _dataset, _output)
    command(commands.register, _dataset).add_argument("--table", required=True)
    report = command(commands.report, _dataset, _output)
    report.add_argument(
        "--incremental", action="store_true", help="read only the changed days"
    )
    analyse = command(commands.analyse, _dataset, _some_days, _optional_output)
    analyse.add_argument(
        "name", type=_analysis_name, help="one that 'list' marks with *"
    )
    _add_key_value_arg(
        analyse, "--set", "an option of the analysis; see 'list NAME'", _numeric_pair
    )
    command(commands.train, _dataset, _some_days, _model).add_argument(
        "kind", choices=MODELS
    )
    command(commands.predict, _dataset, _some_days, _model, _optional_output)
    command(commands.evaluate, _dataset, _some_days, _model, _optional_output)
    stream = command(commands.stream, _stream, _output, _id_width)
    stream.add_argument("job", choices=commands.FEED_JOBS)
    command(commands.stream_alerts, _stream, _dataset, _output)
    command(commands.stream_changes, _stream, _dataset, _id_index)
    query = command(commands.query, _optional_output)
    query.add_argument("name", type=_query_name, help="see the command 'list'")
    query.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    command(commands.sql, _dataset, _optional_output).add_argument("statement")
    listing = choices.add_parser(
        "list", help="List the ready-made queries, or describe one."
    )
    listing.add_argument("name", type=_query_name, nargs="?")
    return parser


def _format_overview() -> str:
    lines = [
        f"{name:30}{'*' if name in ANALYSES else ' '} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in get_all_queries().items()
    ]
    return "\n".join(lines)


def _format_description(name: str) -> str:
    description = inspect.getdoc(get_all_queries()[name])
    if name not in ANALYSES:
        return description
    options = "".join(
        f" [--set {key}={value}]" for key, value in get_default_options(name).items()
    )
    return f"{description}\n\nOn a dataset: spokelake analyse {name} --dataset FOLDER{options}"


def _session(parser: Parser) -> None:
    parser.add_argument("--master", help="Spark master, such as local[8]")
    _add_key_value_arg(parser, "--conf", "a Spark setting", _pair)
    parser.add_argument("--rows", type=int, default=50, help="rows of a result to show")


def _source(parser: Parser) -> None:
    parser.add_argument("--source", help="path of the source table")
    parser.add_argument("--format", default="parquet", help="any Spark data source")
    _add_key_value_arg(parser, "--option", "an option of the data source", _pair)


def _dataset(parser: Parser) -> None:
    parser.add_argument(
        "--dataset", required=True, help="root folder of the trip dataset"
    )
    _id_width(parser)


def _id_width(parser: Parser) -> None:
    meaning = (
        "width of ids; by default each day keeps its own, and a new dataset has 32"
    )
    parser.add_argument("--id-bits", type=int, choices=(32, 64), help=meaning)


def _id_index(parser: Parser) -> None:
    parser.add_argument(
        "--id-index", help="folder for a lasting index of the days that hold an id"
    )


def _layout(parser: Parser) -> None:
    parser.add_argument(
        "--daily-folders", action="store_true", help="no folders per hour"
    )
    parser.add_argument(
        "--partition-names", nargs=2, default=PARTITION_NAMES, metavar=("DATE", "HOUR")
    )


def _loader(parser: Parser) -> None:
    _source(parser)
    _dataset(parser)
    _layout(parser)
    parser.add_argument("--table", help="external table to register after the load")
    parser.add_argument(
        "--all-columns", action="store_true", help="store further source columns"
    )
    parser.add_argument(
        "--day-offset", type=int, default=DAY_OFFSET, help="day minus run date"
    )
    parser.add_argument("--days-per-job", type=int, help="store a long range in pieces")
    parser.add_argument(
        "--max-loss", type=float, default=1, help="share of rows a day may lose"
    )


def _run_range(parser: Parser) -> None:
    parser.add_argument("first_run", metavar="FIRST_RUN_DATE", type=_day)
    parser.add_argument("last_run", metavar="LAST_RUN_DATE", type=_day)


def _some_days(parser: Parser) -> None:
    parser.add_argument(
        "--days", type=_day, nargs=2, metavar=("FIRST", "LAST"), help="only these"
    )


def _model(parser: Parser) -> None:
    parser.add_argument("--model", required=True, help="folder of the trained model")


def _output(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="folder for the stored result")


def _optional_output(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )


def _stream(parser: Parser) -> None:
    parser.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder that records the progress"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or the like"
    )


def _add_key_value_arg(
    parser: Parser, flag: str, meaning: str, parse: Callable[[str], tuple]
) -> None:
    parser.add_argument(
        flag, type=parse, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _numeric_pair(text: str) -> tuple[str, int | float]:
    key, value = _pair(text)
    try:
        number = float(value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected a number for {key}, got {value!r}"
        ) from error
    return key, int(number) if number.is_integer() else number


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _query_name(text: str) -> str:
    if text not in get_all_queries():
        raise argparse.ArgumentTypeError(
            f"no query {text!r}; the command 'list' shows them all"
        )
    return text


def _analysis_name(text: str) -> str:
    if text not in ANALYSES:
        raise argparse.ArgumentTypeError(
            f"no analysis {text!r}; 'list' marks them with *"
        )
    return text
