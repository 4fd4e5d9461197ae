"""Command-line entry point: ``python -m keystrand JOB [options]``. The default job is ``fan-out``."""

import logging
import sys
from collections.abc import Sequence

from keystrand.cli.arguments import build_parser
from keystrand.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(
        (sys.argv[1:] if argv is None else argv) or ["fan-out"]
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("keystrand").setLevel(logging.INFO)
    args.run(get_session(f"keystrand {args.job}"), args)
