"""Command-line interface."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from claimlake.cli.arguments import build_parser
from claimlake.cli.commands import UsageError
from claimlake.session import session_builder
from claimlake.sources.versioned import SchemaMismatch

EXIT_REJECTED = 2

# Errors the user can fix from the message alone, so no traceback is printed.
_HANDLED_ERRORS = (AnalysisException, FileExistsError, SchemaMismatch, UsageError)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return args.action(spark or session_builder().getOrCreate(), args) or 0
    except _HANDLED_ERRORS as error:
        parser.exit(EXIT_REJECTED, f"claimlake: {error}\n")
