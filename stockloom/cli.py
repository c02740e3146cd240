"""CLI to list and run jobs, query the star schema, evaluate what-if scenarios and prepare a data directory."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockloom.jobs import AREAS, JOBS, accepts, discover_jobs
from stockloom.operators.allocation import DEFAULT_LIMITS
from stockloom.operators.boosting import DEFAULT_SETTINGS, BoostingSettings
from stockloom.operators.policy import DEFAULT_ASSUMPTIONS, Assumptions
from stockloom.operators.price_search import Limits
from stockloom.operators.scenarios import (
    SETTING_RANGES,
    USUAL_SETTINGS,
    score_scenarios,
    single_scenario,
)
from stockloom.plans.data import RetailData
from stockloom.plans.reports import DEFAULT_SPLITS, SplitDates
from stockloom.plans.star import publish_star
from stockloom.plans.uploads import import_sales_files
from stockloom.session import build_session
from stockloom.sources.csv_files import export_csv
from stockloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockloom", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set one"
    )
    spark_parser.add_argument(
        "--conf", type=_parse_conf, action="append", default=[], metavar="KEY=VALUE"
    )
    data_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    data_parser.add_argument("--data", required=True, help="folder of the input tables")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", parents=[data_parser], help="run a job")
    run_parser.add_argument(
        "job", type=_validate_job_name, help="one of the names that 'list' shows"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's files and its result"
    )
    run_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the stored result",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    run_parser.add_argument(
        "--budget",
        type=float,
        default=DEFAULT_LIMITS.budget,
        help="for jobs that make an order plan",
    )
    run_parser.add_argument(
        "--capacity",
        type=float,
        default=DEFAULT_LIMITS.capacity,
        help="for jobs that make an order plan",
    )
    run_parser.add_argument(
        "--trees",
        type=int,
        default=DEFAULT_SETTINGS.trees,
        help="for jobs that use the boosted model",
    )
    run_parser.add_argument(
        "--source", help="plain sales CSV files, for clean_uploaded_sales to read"
    )
    for name, default in vars(DEFAULT_ASSUMPTIONS).items():
        run_parser.add_argument(
            _to_cli_flag(name),
            type=float,
            default=default,
            help=f"for jobs that plan stock; usually {default}",
        )
    for name, default in DEFAULT_SPLITS._asdict().items():
        run_parser.add_argument(
            _to_cli_flag(name),
            type=_parse_date,
            default=default,
            help=f"for the standing reports; usually {default}",
        )
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[spark_parser],
        help="query the tables and views of a loaded star",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--star",
        required=True,
        help="output folder of load_star_schema or full_refresh_run",
    )
    sql_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    sql_parser.set_defaults(command=_run_sql)

    whatif_parser = subparsers.add_parser(
        "whatif", parents=[data_parser], help="project one product under one scenario"
    )
    whatif_parser.add_argument("product", help="the product's id")
    for name, default in USUAL_SETTINGS.items():
        min_value, max_value = SETTING_RANGES[name]
        help_text = f"{min_value} to {max_value}; usually {default}"
        whatif_parser.add_argument(
            _to_cli_flag(name), type=type(default), default=default, help=help_text
        )
    whatif_parser.set_defaults(command=_run_scenario)

    import_parser = subparsers.add_parser(
        "import-sales",
        parents=[data_parser],
        help="make the raw sales table from CSV files",
    )
    import_parser.add_argument("source", help="a sales CSV file, or a folder of them")
    import_parser.set_defaults(
        command=lambda options: import_sales_files(
            _create_session(options), options.source, options.data
        )
    )

    clean_parser = subparsers.add_parser(
        "keep-clean-sales",
        parents=[data_parser],
        help="clean the sales once for all later jobs",
    )
    clean_parser.set_defaults(
        command=lambda options: RetailData(
            _create_session(options), options.data
        ).keep_clean_sales()
    )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_date(text: str) -> str:
    return datetime.date.fromisoformat(text).isoformat()


def _validate_job_name(text: str) -> str:
    if text not in JOBS:
        raise argparse.ArgumentTypeError(
            f"there is no job {text!r}; 'stockloom list' shows them all"
        )
    return text


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(f"\n{area.__doc__.splitlines()[0]}")
        for name, job in discover_jobs(area).items():
            print(f"  {name:32}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        "output_dir": options.output,
        "limits": Limits(options.budget, options.capacity),
        "settings": BoostingSettings(trees=options.trees),
        "assumptions": Assumptions(
            **{name: getattr(options, name) for name in vars(DEFAULT_ASSUMPTIONS)}
        ),
        "splits": SplitDates(*(getattr(options, name) for name in SplitDates._fields)),
        "source": options.source,
    }
    result = job(
        _create_session(options),
        options.data,
        **{name: job_kwargs[name] for name in job_kwargs if accepts(job, name)},
    )
    _write_result(result, options).show(options.show, truncate=False)


def _write_result(result: DataFrame, options: argparse.Namespace) -> DataFrame:
    if not options.output:
        return result
    write = export_csv if options.format == "csv" else write_table
    return write(result, f"{options.output}/results/{options.job}.{options.format}")


def _run_sql(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    publish_star(spark, options.star)
    spark.sql(options.statement).show(options.show, truncate=False)


def _run_scenario(options: argparse.Namespace) -> None:
    data = RetailData(_create_session(options), options.data)
    try:
        scenario = single_scenario(
            data.spark, **{name: getattr(options, name) for name in USUAL_SETTINGS}
        )
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    sales, product = (
        df.filter(df.product_id == options.product)
        for df in (data.sales, data.products)
    )
    if product.isEmpty():
        raise SystemExit(f"There is no product {options.product!r}")
    score_scenarios(sales, product, scenario).show(truncate=False, vertical=True)
