"""Command-line interface: ``python -m cellmart <job> --data-dir <location> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame

from cellmart.errors import DatabaseUnavailableError, DataQualityError, SchemaError
from cellmart.functions.dates import Period
from cellmart.loads.landing import Since
from cellmart.session import build_session
from cellmart.warehouse.dimensions import PreviousPlanScope

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "loads",
    "warehouse",
    "quality",
    "analytics",
    "features",
    "models",
    "streaming",
)


def period(text: str) -> Period:
    """Parse two ISO dates in the form ``FIRST:LAST``."""
    first, last = text.split(":")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def start_time(text: str) -> datetime | Since | None:
    """Parse an ISO timestamp, a ``Since`` value, or 'all' for no lower bound."""
    presets = {"all": None, **{str(since): since for since in Since}}
    return presets[text] if text in presets else datetime.fromisoformat(text)


# argparse settings by type annotation. Parameters of other types are not exposed in the CLI.
OPTION_TYPES = {
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    Decimal: {"type": Decimal, "metavar": "NUMBER"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    datetime
    | Since
    | None: {"type": start_time, "metavar": "TIME|yesterday|last-load|all"},
    Period: {"type": period, "metavar": "FIRST:LAST"},
    PreviousPlanScope: {"choices": get_args(PreviousPlanScope)},
}


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in ``JOB_PACKAGES`` and return them by name.

    A job is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame.
    """
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"cellmart.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, _is_job))
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cellmart", description="Run a subscriber warehouse job."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    formatter = argparse.RawDescriptionHelpFormatter
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, help=summary, description=doc, formatter_class=formatter
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in OPTION_TYPES:
                _add_option(command, parameter)
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print or write its result.

    Returns 0 on success, or 1 on a schema, data quality or database connection error.
    """
    arguments = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cellmart").setLevel(logging.INFO)
    try:
        result = job(build_session(f"cellmart {job.__name__}"), **arguments)
    except (SchemaError, DataQualityError, DatabaseUnavailableError) as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {parameter.default}",
        **OPTION_TYPES[parameter.annotation],
    )
