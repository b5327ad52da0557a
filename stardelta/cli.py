"""Command-line interface for the batch job and the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stardelta.jobs.recommend import RunSettings, run_on_folder
from stardelta.plans import registry


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a one-line error message on a missing input or an invalid setting."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stardelta").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        raise SystemExit(f"stardelta: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stardelta", description="Recommendations from pairwise rating deviations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master URL, if Spark's own settings should not decide"
    )

    defaults = RunSettings()
    run = subparsers.add_parser(
        "run",
        parents=[spark_parser],
        help="train on a folder of exports and publish lists",
    )
    run.add_argument(
        "--data-dir",
        default="data",
        help="folder with ratings and movies (%(default)s)",
    )
    run.add_argument(
        "--results-dir",
        default="results",
        help="folder for lists, metrics and stages (%(default)s)",
    )
    run.add_argument(
        "--by-headings",
        action="store_true",
        help="find CSV columns by the header, not by position",
    )
    run.add_argument(
        "--top-n",
        type=int,
        default=defaults.top_n,
        help="movies per user (%(default)s)",
    )
    run.add_argument(
        "--skip-sweep",
        action="store_true",
        help="do not time the matrix on fractions of the data",
    )
    run.add_argument(
        "--train-share",
        type=float,
        default=defaults.train_share,
        help="share to train on (%(default)s)",
    )
    run.add_argument(
        "--seed",
        type=int,
        default=defaults.seed,
        help="seed of the split (%(default)s)",
    )
    run.add_argument(
        "--sample-user",
        type=int,
        default=defaults.sample_user,
        help="whose list to log (%(default)s)",
    )
    run.set_defaults(command=_run)

    query = subparsers.add_parser(
        "query",
        parents=[spark_parser],
        help="run one ready-made query on Parquet tables",
    )
    query.add_argument(
        "name",
        choices=registry.all_queries(),
        metavar="NAME",
        help="see the 'list' command",
    )
    query.add_argument(
        "--tables-dir",
        required=True,
        help="folder with ratings.parquet and the other tables",
    )
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    query.add_argument(
        "--keep-dir",
        help="folder for the model or tables that the query stores on the way",
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _create_spark_session(arguments: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("stardelta")
    return (
        builder.master(arguments.master) if arguments.master else builder
    ).getOrCreate()


def _run(arguments: argparse.Namespace) -> None:
    settings = RunSettings(
        top_n=arguments.top_n,
        skip_sweep=arguments.skip_sweep,
        train_share=arguments.train_share,
        seed=arguments.seed,
        sample_user=arguments.sample_user,
        by_headings=arguments.by_headings,
    )
    run_on_folder(
        _create_spark_session(arguments),
        arguments.data_dir,
        arguments.results_dir,
        settings,
    )


def _run_query(arguments: argparse.Namespace) -> None:
    query = registry.all_queries()[arguments.name]
    options = {"keep_dir": arguments.keep_dir} if arguments.keep_dir else {}
    if options and "keep_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{arguments.name} stores nothing that could be kept")
    result = query(_create_spark_session(arguments), arguments.tables_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for module in registry.QUERY_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name, query in registry.get_module_queries(module).items():
            print(f"  {name:<30} {_get_doc_summary(query)}")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
