"""Command-line interface. See ``python -m tallyward --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.columns import HEADER_STYLES, normalize_headers
from tallyward.plans.broadband import queries as broadband
from tallyward.plans.downloads import queries as downloads
from tallyward.plans.downloads.imports import IMPORTERS, YEARLY_TABLES
from tallyward.plans.downloads.jobs import LAYOUTS, loaded_downloads, ingest_delivery
from tallyward.plans.downloads.statewide import load_statewide_files
from tallyward.plans.equity import queries as equity
from tallyward.plans.equity import release as education
from tallyward.plans.housing import queries as housing
from tallyward.plans.housing import release
from tallyward.plans.housing.summaries import estimate_from_summaries
from tallyward.plans.outputs import Outputs
from tallyward.plans.reports import queries as reports
from tallyward.plans.reports.jobs import crawl_history, crawl_reports
from tallyward.plans.reports.pages import (
    PUBLISHED_YEARS,
    build_report_areas,
    build_state_and_county_areas,
)
from tallyward.plans.schools import queries as schools
from tallyward.plans.settings import DEFAULTS, Settings
from tallyward.session import CHECKPOINT_DIR_KEY, build_session
from tallyward.sources.csv import read_csv_table
from tallyward.sources.delimited import SEPARATORS, read_delimited
from tallyward.sources.folder import Folder
from tallyward.sources.segments import SEGMENT_BYTES
from tallyward.sources.store import StoredTable
from tallyward.sources.tables import read_table
from tallyward.sources.web import WEB_SCHEMES, build_request_grid
from tallyward.streaming.catalog import STREAMS

Query = Callable[..., DataFrame]

QUERY_MODULES = (housing, reports, schools, downloads, broadband, equity)

# Scalar settings exposed as CLI options. The others are tables and must be set from Python.
_SIMPLE_SETTINGS = [field for field in fields(Settings) if field.type in (int, str)]
_SUMMARY_FILE_OPTIONS = (
    "students_csv",
    "census_csv",
    "multipliers_csv",
    "doubled_up_csv",
)
_STATEWIDE_LAYOUTS = {layout.dataset: layout for layout in LAYOUTS}


def catalog(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0] for name, query in catalog().items()
        }
        print(
            "".join(f"{name:34}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    spark_conf = (
        {CHECKPOINT_DIR_KEY: options.shared_folder} if options.shared_folder else {}
    )
    options.action(spark or build_session(settings=spark_conf), options)


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    query = catalog()[options.name]
    all_kwargs = {
        "output_dir": options.output,
        "settings": _build_settings(options),
        "single_file": options.single_file,
    }
    query_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in all_kwargs
    }
    result = query(spark, options.data, **query_kwargs)
    if options.output is None:
        result.show(truncate=False)
        return
    outputs = Outputs(spark, options.output)
    result_table = outputs.table(
        f"results/{options.name}",
        file_format=options.format,
        single_file=options.single_file,
    )
    result_table.replace(result)
    print(*result_table.folders(), sep="\n")


def _cmd_release(spark: SparkSession, options: argparse.Namespace) -> None:
    release.run_release(
        spark,
        options.data,
        options.output,
        _build_settings(options),
        options.fresh,
        options.stop_after,
    )
    if options.stop_after is None:
        if options.export:
            release.export_release(spark, options.output, options.export)
        release.summarize_release(spark, options.output).show(truncate=False)


def _cmd_education_release(spark: SparkSession, options: argparse.Namespace) -> None:
    output_names = education.run_release(
        spark, options.data, options.output, options.fresh, options.panels_only
    )
    print(
        *[f"{options.output}/{education.output_path(name)}" for name in output_names],
        sep="\n",
    )


def _cmd_download(spark: SparkSession, options: argparse.Namespace) -> None:
    schema = {"url": "string", "dataset": "string", "file_year": "int"}
    outputs = Outputs(spark, options.output)
    requests = read_csv_table(spark, options.requests_csv, schema)
    fetch_options = {"connections": options.connections, "schemes": options.schemes}
    read_options = {
        "segment_bytes": options.segment_bytes or None,
        "encoding": options.encoding,
    }
    ingest_delivery(
        requests, outputs, options.delivery, **fetch_options, **read_options
    )
    loaded_downloads(outputs).groupBy("dataset", "outcome").count().show(truncate=False)


def _cmd_statewide(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = Outputs(spark, options.output)
    layout = _STATEWIDE_LAYOUTS[options.dataset]
    fetch_options = {
        "connections": options.connections,
        "segment_bytes": options.segment_bytes or None,
    }
    lines = load_statewide_files(
        dict(options.files),
        outputs,
        layout,
        options.delivery,
        options.encoding,
        **fetch_options,
    )
    lines.groupBy("file_year").count().orderBy("file_year").show(truncate=False)


def _cmd_estimate(spark: SparkSession, options: argparse.Namespace) -> None:
    files = [getattr(options, name) for name in _SUMMARY_FILE_OPTIONS]
    estimate = estimate_from_summaries(spark, *files, _build_settings(options))
    outputs = Outputs(spark, options.output)
    release.publish_estimate(estimate, outputs)
    print(*outputs.table(release.ESTIMATE_CSV).folders())


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = STREAMS[options.name]
    active_stream = stream.start(
        spark, options.inbox, options.output, options.data, options.every
    )
    active_stream.query.awaitTermination()
    if active_stream.table.exists():
        print(*active_stream.table.folders(), sep="\n")


def _cmd_import(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.append and options.table not in YEARLY_TABLES:
        raise SystemExit(
            f"only these tables can be added to: {', '.join(YEARLY_TABLES)}"
        )
    df = IMPORTERS[options.table](spark, options.files)
    mode = "append" if options.append else "error"
    df.write.parquet(f"{options.data}/{options.table}.parquet", mode)


def _cmd_convert(spark: SparkSession, options: argparse.Namespace) -> None:
    schema = dict(options.schema)
    types = dict(options.types)
    df = read_delimited(
        spark, options.files, options.sep, schema, types, encoding=options.encoding
    )
    if options.header_style:
        df = normalize_headers(df, options.header_style)
    df.write.parquet(options.output)
    df.printSchema()


def _cmd_crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    areas = build_state_and_county_areas(spark, settings)
    years = options.years or [settings.school_year]
    fetch_options = {
        "connections": options.connections,
        "schemes": [options.template.partition(":")[0]],
    }
    requests = build_request_grid(areas, options.template, school_year=years)
    pages = crawl_reports(requests, options.store, **fetch_options)
    if Folder(spark, options.data).has("report_pages.parquet"):
        existing_pages = read_table(spark, options.data, "report_pages")
        pages = pages.join(existing_pages, "page_id", "left_anti")
    pages.write.parquet(f"{options.data}/report_pages.parquet", mode="append")


def _cmd_history(spark: SparkSession, options: argparse.Namespace) -> None:
    areas = build_report_areas(
        read_table(spark, options.data, "enrollment"), _build_settings(options)
    )
    fetch_options = {
        "connections": options.connections,
        "schemes": [options.template.partition(":")[0]],
    }
    outputs = Outputs(spark, options.output)
    history = crawl_history(
        areas, options.years, outputs, options.template, **fetch_options
    )
    history.groupBy("school_year", "outcome").count().show(truncate=False)


def _cmd_where(spark: SparkSession, options: argparse.Namespace) -> None:
    table = StoredTable(spark, options.table)
    print(*(table.superseded() if options.superseded else table.folders()), sep="\n")


def _build_settings(options: argparse.Namespace) -> Settings:
    return replace(
        DEFAULTS,
        **{field.name: getattr(options, field.name) for field in _SIMPLE_SETTINGS},
    )


def _parse_column_spec(option: str) -> tuple[str, str | None]:
    """Parse ``NAME=TYPE``, or a bare column name whose type will be inferred."""
    name, _, dtype = option.partition("=")
    return name, dtype or None


def _parse_source_year(option: str) -> tuple[str, int]:
    year, _, source = option.partition("=")
    return source, int(year)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the analyses")

    session, data, settings = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    session.add_argument("--shared-folder", help=f"sets {CHECKPOINT_DIR_KEY}")
    data.add_argument("--data", required=True, help="the folder of the input tables")
    for field in _SIMPLE_SETTINGS:
        option = "--" + field.name.replace("_", "-")
        settings.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[session, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    run_cmd = add_command("run", _cmd_run, "run one analysis", data, settings)
    run_cmd.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the list command"
    )
    run_cmd.add_argument(
        "--output",
        help="where to store the result; without it, its first rows are shown",
    )
    run_cmd.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_cmd.add_argument(
        "--single-file", action="store_true", help="write a small CSV as one file"
    )

    release_cmd = add_command(
        "release", _cmd_release, "build or resume the housing release", data, settings
    )
    release_cmd.add_argument("--output", required=True)
    release_cmd.add_argument(
        "--fresh", action="store_true", help="redo finished stages too"
    )
    release_cmd.add_argument("--stop-after", choices=release.STAGES)
    release_cmd.add_argument(
        "--export", help="also write six CSV files at fixed paths in this folder"
    )

    education_cmd = add_command(
        "education", _cmd_education_release, "build or resume the school release", data
    )
    education_cmd.add_argument("--output", required=True)
    education_cmd.add_argument(
        "--fresh", action="store_true", help="redo finished outputs too"
    )
    education_cmd.add_argument("--panels-only", action="store_true")

    estimate_cmd = add_command(
        "estimate", _cmd_estimate, "publish the estimate from four CSV files", settings
    )
    for name in _SUMMARY_FILE_OPTIONS:
        estimate_cmd.add_argument(name)
    estimate_cmd.add_argument("--output", required=True)

    stream_cmd = add_command(
        "stream", _cmd_stream, "bring a result up to date with newly arrived files"
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--output", required=True, help="where the result and progress are kept"
    )
    stream_cmd.add_argument(
        "--data", help="the input tables, for fixed rents or districts"
    )
    stream_cmd.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )

    import_cmd = add_command(
        "import", _cmd_import, "turn published files into an input table", data
    )
    import_cmd.add_argument("table", choices=IMPORTERS)
    import_cmd.add_argument("files", nargs="+")
    import_cmd.add_argument(
        "--append", action="store_true", help="add further years to a table"
    )

    convert_cmd = add_command(
        "convert", _cmd_convert, "stack delimited files under detected types as Parquet"
    )
    convert_cmd.add_argument("files", nargs="+")
    convert_cmd.add_argument("--output", required=True, help="a new folder")
    convert_cmd.add_argument("--header-style", choices=HEADER_STYLES)
    convert_cmd.add_argument(
        "--sep", help=f"a character, or one of {', '.join(SEPARATORS)}"
    )
    for option, help_text in (
        ("--schema", "the first columns, in order"),
        ("--types", "by header"),
    ):
        convert_cmd.add_argument(
            option,
            nargs="+",
            type=_parse_column_spec,
            default=[],
            metavar="NAME=TYPE",
            help=help_text,
        )

    statewide_cmd = add_command(
        "statewide", _cmd_statewide, "load very large yearly files, from disk or web"
    )
    statewide_cmd.add_argument("dataset", choices=_STATEWIDE_LAYOUTS)
    statewide_cmd.add_argument(
        "files", nargs="+", type=_parse_source_year, metavar="YEAR=PATH_OR_ADDRESS"
    )
    statewide_cmd.add_argument("--output", required=True)
    statewide_cmd.add_argument(
        "--delivery", default="statewide", help="a new name fetches afresh"
    )

    download_cmd = add_command(
        "download", _cmd_download, "fetch yearly files and add them to typed tables"
    )
    download_cmd.add_argument(
        "requests_csv", help="a CSV file with url, dataset and file_year"
    )
    download_cmd.add_argument("--output", required=True)
    download_cmd.add_argument(
        "--delivery", required=True, help="a name; the same one again resumes"
    )
    download_cmd.add_argument("--schemes", nargs="+", default=WEB_SCHEMES)

    crawl_cmd = add_command(
        "crawl", _cmd_crawl, "fetch the state and county reports", data, settings
    )
    crawl_cmd.add_argument(
        "--store", required=True, help="where responses are kept between attempts"
    )
    crawl_cmd.add_argument(
        "--years", nargs="+", help="school years; by default --school-year"
    )

    history_cmd = add_command(
        "history", _cmd_history, "crawl all reports into stored counts", data, settings
    )
    history_cmd.add_argument("--output", required=True)
    history_cmd.add_argument("--years", nargs="+", default=PUBLISHED_YEARS)
    for cmd in (crawl_cmd, history_cmd):
        cmd.add_argument(
            "template", help="an address with {cds}, {agg_level}, {school_year}"
        )
    for cmd in (statewide_cmd, download_cmd, crawl_cmd, history_cmd):
        cmd.add_argument("--connections", type=int, default=4)
    for cmd, segment_bytes in ((statewide_cmd, SEGMENT_BYTES), (download_cmd, 0)):
        help_text = "fetch larger files in parallel segments; 0 for never (default: %(default)s)"
        cmd.add_argument(
            "--segment-bytes", type=int, default=segment_bytes, help=help_text
        )
    for cmd in (convert_cmd, statewide_cmd, download_cmd):
        cmd.add_argument(
            "--encoding", default="utf-8", help="of the files, such as cp1252"
        )

    where_cmd = add_command(
        "where", _cmd_where, "print the folders that hold a stored table's files"
    )
    where_cmd.add_argument("table", help="the path of the table")
    where_cmd.add_argument(
        "--superseded", action="store_true", help="print those no longer in use instead"
    )
    return parser
