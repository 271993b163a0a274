"""Command-line interface.

Every public function in ``batch``, ``streams`` and ``browse`` is a subcommand. Its parameter names
determine its options, which the ``options`` module declares and resolves to DataFrames and
settings.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from tenderflow.cli import batch, browse, options, streams
from tenderflow.cli.catalog import get_public_functions
from tenderflow.session import scratch_scope, create_session_builder
from tenderflow.sources.versions import Version


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenderflow",
        description="Card-payment analytics and provider routing on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (batch, streams, browse):
        for name, function in get_public_functions(module).items():
            description = inspect.getdoc(function)
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
            )
            subparser.set_defaults(function=function)
            for parameter in inspect.signature(function).parameters.values():
                options.add_parameter_options(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion, then clean up its scratch directories."""
    args = build_parser().parse_args(argv)
    spark = create_session_builder(f"tenderflow {args.command}").getOrCreate()
    with scratch_scope(spark):
        inputs = options.CommandInputs(spark, args)
        result = args.function(
            *map(inputs.get, inspect.signature(args.function).parameters)
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, Version):
            print(f"Published {result.path}")
