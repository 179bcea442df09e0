"""The ``forecastlake`` CLI for running jobs manually or from a scheduler."""

import logging
import sys
from collections.abc import Sequence

from forecastlake.cli.arguments import build_parser
from forecastlake.jobs.counting import CountMismatchError
from forecastlake.jobs.extract import MissingApiKeyError, TooManyFailuresError
from forecastlake.session import build_session
from forecastlake.streaming.batches import UntrackedTableError

# Errors the user can fix, reported without a stack trace.
_EXPECTED_ERRORS = (
    CountMismatchError,
    FileNotFoundError,
    UntrackedTableError,
    MissingApiKeyError,
    TooManyFailuresError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is nonzero if it fails to start or finish."""
    options = build_parser().parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("forecastlake").setLevel(logging.INFO)
    try:
        options.command(build_session(dict(options.conf)), options)
    except _EXPECTED_ERRORS as exc:
        print(f"forecastlake: {exc}", file=sys.stderr)
        return 1
    return 0
