"""Command-line interface: ``python -m tillwire [command ...] [--report NAME] [--follow NAME]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from textwrap import fill

from pyspark.sql import SparkSession

from tillwire.plans.commands import COMMANDS, NIGHTLY_COMMANDS, run_commands
from tillwire.plans.reports import REPORTS, save_reports
from tillwire.session import build_session
from tillwire.settings import load_settings
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Warehouse
from tillwire.streaming.follow import STREAMS, follow


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    summaries = {name: job.__doc__.splitlines()[0] for name, job in COMMANDS.items()}
    summaries["nightly"] = f"Run {', '.join(NIGHTLY_COMMANDS)}."
    sections = {
        "commands": "\n".join(
            f"  {name:<18}{summary}" for name, summary in summaries.items()
        ),
        "reports": fill(
            ", ".join(REPORTS), 110, initial_indent="  ", subsequent_indent="  "
        ),
        "streams": f"  {', '.join(STREAMS)}",
    }
    parser = argparse.ArgumentParser(
        prog="tillwire",
        description="Sync the databases of a chain's tills with its central service. With nothing to do, run sync.",
        epilog="\n\n".join(f"{title}:\n{text}" for title, text in sections.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    append_opts = {"action": "append", "default": []}
    name_opts = {**append_opts, "type": str.lower, "metavar": "NAME"}
    parser.add_argument(
        "commands",
        nargs="*",
        type=str.lower,
        choices=summaries,
        metavar="command",
        help="run in turn",
    )
    parser.add_argument(
        "--report",
        choices=REPORTS,
        help="save a report once the commands are done",
        **name_opts,
    )
    parser.add_argument(
        "--follow",
        choices=STREAMS,
        help="then run a stream on the landing folder",
        **name_opts,
    )
    parser.add_argument("--config", metavar="FILE", help="a TOML file of settings")
    parser.add_argument(
        "--set",
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="override one setting",
        **append_opts,
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the commands, reports and streams in ``argv``, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwire").setLevel(logging.INFO)
    try:
        settings = load_settings(args.config, dict(args.set))
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    commands = (
        args.commands if args.commands or args.report or args.follow else ["sync"]
    )
    required = ["warehouse"] if settings.till_databases else ["source", "warehouse"]
    if args.follow:
        required.append("landing")
    if "backfill" in commands:
        required.append("backfill_table")
    if missing := [name for name in required if not getattr(settings, name)]:
        parser.error(f"these settings are required: {', '.join(missing)}")

    # A chain onboarded from its tills needs no source, so the warehouse directory serves as an empty one.
    source = Source(
        spark or build_session(),
        settings.source or settings.warehouse,
        settings.source_options,
    )
    warehouse = Warehouse(source, settings.warehouse, settings.till_groups)
    steps = [
        step
        for name in commands
        for step in (NIGHTLY_COMMANDS if name == "nightly" else [name])
    ]
    run_commands(warehouse, settings, steps)
    save_reports(warehouse, settings, args.report)
    follow(warehouse, settings, args.follow)
