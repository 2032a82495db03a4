"""Run one job from the command line, or list the jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from touchline import plans
from touchline.session import build_session
from touchline.sources.stored import ParquetTable


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the available jobs, keyed by name.

    A job is a public function under `touchline.plans` whose first two parameters are `spark` and `source_dir`.
    """
    registry = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "source_dir"]:
                registry[name] = function
    return dict(sorted(registry.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its result, also writing it to Parquet if `--output` is set."""
    registry = jobs()
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        "touchline",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=registry, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("source_dir", help="the folder that holds the raw tables")
    parser.add_argument(
        "--output",
        help="the folder for the job's tables; its result goes to results/JOB in there",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    spark = build_session(f"touchline {args.job}", args.master)
    job = registry[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.source_dir, **({"output_dir": args.output} if writes_tables else {})
    )
    if args.output:
        result = ParquetTable(spark, f"{args.output}/results", args.job).store(result)
    result.show(args.show, truncate=False)
