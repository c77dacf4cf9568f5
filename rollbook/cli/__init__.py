"""The ``rollbook`` command-line interface."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from rollbook.cli.arguments import build_parser
from rollbook.cli.commands import UsageError


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures propagate so that schedulers see a non-zero exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        args.action(args)
    except UsageError as exc:
        parser.error(str(exc))
