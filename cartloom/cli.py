"""Command-line interface. Run ``python -m cartloom``, or pass ``cartloom/__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartloom import registry
from cartloom.functions.labels import TIME_SLOTS
from cartloom.insights import dashboard, pages
from cartloom.model.star import Model, StoredModel
from cartloom.plans.analyses import ANALYSES, run_analysis
from cartloom.plans.build import build
from cartloom.plans.refresh import refresh_folders
from cartloom.quality.checks import QualityError, enforce_quality_gate
from cartloom.session import build_session
from cartloom.sources.landing import append_landing, land_csv_folders
from cartloom.storage import files
from cartloom.storage.tables import write_csv, write_table

log = logging.getLogger("cartloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 for missing input or failed checks, else 0."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "model" in options and not (options.data or options.model):
        parser.error("one of --data and --model is required")
    if options.command == "list":
        for name in registry.QUERIES:
            print(f"{name:33}{registry.get_query_description(name)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.action(build_session(), options)
    except (FileNotFoundError, QualityError) as exc:
        log.error("%s", exc)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s: missing input", exc.getMessageParameters()["path"])
    return 1


def _cmd_build(spark: SparkSession, options: argparse.Namespace) -> int:
    return build(spark, options.raw_dir, options.out, options.no_export)


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    summary = refresh_folders(
        land_csv_folders(spark, options.raw_dir), options.out, options.database
    )
    summary.orderBy("folder").show(len(options.raw_dir), truncate=False)
    return 0


def _cmd_land(spark: SparkSession, options: argparse.Namespace) -> int:
    append_landing(land_csv_folders(spark, options.raw_dir), options.out)
    return 0


def _cmd_check(spark: SparkSession, options: argparse.Namespace) -> int:
    enforce_quality_gate(_model(spark, options))
    log.info("All quality checks passed.")
    return 0


def _cmd_analyse(spark: SparkSession, options: argparse.Namespace) -> int:
    _output_result(
        run_analysis(_model(spark, options), options.name, **dict(options.set)),
        options.name,
        options,
    )
    return 0


def _cmd_dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    model = _model(spark, options)
    filters = dashboard.Filters(options.department, options.time_slot, options.orders)
    if options.measures_by is not None:
        _output_result(
            dashboard.measures(model, options.measures_by, filters),
            "bi_measures",
            options,
        )
    else:
        for name, df in pages.build_visuals(model, filters).items():
            _output_result(df, name, options)
    return 0


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> int:
    query = registry.QUERIES[options.name]
    if registry.writes_output(options.name):
        query(spark, options.data, out_dir=options.out).show(
            options.rows, truncate=False
        )
        log.info(
            "Output is in %s", options.out or "scratch space; give --out to keep it"
        )
    else:
        _output_result(query(spark, options.data), options.name, options)
    return 0


def _model(spark: SparkSession, options: argparse.Namespace) -> Model:
    if options.model:
        return StoredModel.open(spark, options.model, options.folder, options.data)
    return Model.read(spark, options.data, options.folder)


def _output_result(result: DataFrame, name: str, options: argparse.Namespace) -> None:
    if options.out and options.format == "csv":
        result = write_csv(result, files.join(options.out, name))
    elif options.out:
        result = write_table(result, options.out, name)
    result.show(options.rows, truncate=False)


def _parse_setting(text: str) -> tuple[str, int | Fraction]:
    name, _, value = text.partition("=")
    number = Fraction(value)
    return name, int(number) if number.denominator == 1 else number


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartloom", description="Grocery basket analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_cmd(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    add_cmd("list", None, "Name every query and job with its purpose.")
    build_cmd = add_cmd(
        "build",
        _cmd_build,
        "Load one folder of CSV files strictly, and publish it if all checks pass.",
    )
    build_cmd.add_argument(
        "--raw-dir", required=True, help="folder with the six CSV datasets"
    )
    build_cmd.add_argument(
        "--no-export",
        action="store_true",
        help="write chart data, but no dashboard exports",
    )
    refresh_cmd = add_cmd(
        "refresh",
        _cmd_refresh,
        "Load folders of CSV files, skipping bad records, and report on them.",
    )
    refresh_cmd.add_argument(
        "--database", help="where to publish the tables and views in the catalog"
    )
    land_cmd = add_cmd(
        "land",
        _cmd_land,
        "Add new CSV files to the landing tables that loads, audits and streams read.",
    )
    for subparser in (refresh_cmd, land_cmd):
        subparser.add_argument(
            "--raw-dir", required=True, nargs="+", help="folders of CSV files"
        )
    for subparser in (build_cmd, refresh_cmd, land_cmd):
        subparser.add_argument("--out", required=True, help="folder for the tables")

    check_cmd = add_cmd("check", _cmd_check, "Run the nine quality checks.")
    analyse_cmd = add_cmd(
        "analyse", _cmd_analyse, "Run one analysis, with your own thresholds."
    )
    analyse_cmd.add_argument("name", choices=ANALYSES, metavar="ANALYSIS")
    analyse_cmd.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        help="such as limit=50",
    )
    dashboard_cmd = add_cmd(
        "dashboard",
        _cmd_dashboard,
        "Compute the dashboard's visuals. A slicer left out keeps every row.",
    )
    dashboard_cmd.add_argument(
        "--department", nargs="+", help="the departments to keep"
    )
    dashboard_cmd.add_argument(
        "--time-slot", nargs="+", choices=TIME_SLOTS, help="the time slots to keep"
    )
    dashboard_cmd.add_argument(
        "--orders",
        nargs=2,
        type=int,
        metavar=("MIN", "MAX"),
        help="orders per customer to keep",
    )
    dashboard_cmd.add_argument(
        "--measures-by",
        nargs="*",
        metavar="COLUMN",
        help="give the ten measures per group instead",
    )
    for subparser in (check_cmd, analyse_cmd, dashboard_cmd):
        subparser.add_argument("--data", help="folder with the staging tables")
        subparser.add_argument(
            "--model",
            help="folder with a stored or streamed model, to answer from its fact",
        )
        subparser.add_argument(
            "--folder", help="the export to read, if the tables hold several"
        )
    run_cmd = add_cmd(
        "run",
        _cmd_run,
        "Run any listed query or job. A stream resumes from its earlier --out.",
    )
    run_cmd.add_argument("name", choices=registry.QUERIES, metavar="QUERY")
    run_cmd.add_argument("--data", required=True, help="folder with the input tables")
    for subparser in (analyse_cmd, dashboard_cmd, run_cmd):
        subparser.add_argument("--out", help="folder for the output")
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of a query's result",
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows to print"
        )
    return parser
