"""Command-line interface. Run with ``python -m tilewright COMMAND ...`` or spark-submit."""

import argparse
import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilewright.functions.predicates import RELATION_COLUMNS, PREDICATES
from tilewright.jobs import heatmaps, joins, prepare
from tilewright.jobs.inputs import DatasetSource, ObjectStore, TextFileSource
from tilewright.operators.heatmap import GRID_SIZE, METRICS
from tilewright.operators.spatial_join import JOIN_PREDICATES
from tilewright.operators.tilings import TILING_METHODS
from tilewright.session import build_session
from tilewright.sinks.partitioned import store_table
from tilewright.sinks.records import write_join_records
from tilewright.sources.case_list import read_case_ids
from tilewright.sources.documents import read_json_documents, read_json_images
from tilewright.sources.files import read_partitioned_lines
from tilewright.sources.lines import ID_TAB_POLYGON, LineFormat

_BASE_HELP = "folder with the files ALGO/CASE"
_STORE_HELP = "folder that convert wrote, or the objects folder of prepare"
_OUTPUT_HELP = "folder to write; it must not exist yet"


def _parse_line_format(args: argparse.Namespace) -> LineFormat:
    fields = (
        args.delimiter,
        args.shape_field,
        args.constant_id,
        tuple(map(str.upper, args.kinds)),
    )
    return LineFormat(*fields, delimiter_is_pattern=args.delimiter_is_pattern)


def _run_heatmaps(source: DatasetSource, args: argparse.Namespace, **options) -> str:
    case_ids = args.cases
    if args.case_list:
        case_ids = read_case_ids(source.spark, args.case_list, args.leading_lines)
    option_names = (
        "job_id",
        "metric",
        "grid_size",
        "predicate",
        "batch_bytes",
        "cases_per_batch",
    )
    options |= {name: getattr(args, name) for name in option_names}
    return heatmaps.run_heatmaps(source, args.results, args.algos, case_ids, **options)


def _cmd_heatmap(spark: SparkSession, args: argparse.Namespace) -> str:
    """write a heat map for every case and pair of algorithms"""
    source = TextFileSource(spark, args.base, _parse_line_format(args))
    return _run_heatmaps(source, args, whole_pixels=args.whole_pixels)


def _cmd_binary_heatmap(spark: SparkSession, args: argparse.Namespace) -> str:
    """write heat maps from the objects that prepare or convert stored"""
    return _run_heatmaps(ObjectStore(spark, args.store), args, occupancy=True)


def _bind_dataset_source(
    spark: SparkSession,
    args: argparse.Namespace,
    file_job: Callable,
    store_job: Callable,
) -> Callable[..., DataFrame]:
    """Select the file or store variant of a job and bind its input arguments."""
    if args.store:
        return partial(store_job, ObjectStore(spark, args.store), args.datasets)
    options = {"by_case": args.by_case, "line_format": _parse_line_format(args)}
    return partial(file_job, spark, args.datasets, **options)


def _cmd_join(spark: SparkSession, args: argparse.Namespace) -> str:
    """join every two datasets and write the pairs with their overlap"""
    join = _bind_dataset_source(spark, args, joins.join_files, joins.join_stored)
    tiling = None if args.tiling == "none" else args.tiling
    pairs_df = join(
        args.predicate, tiling, args.tile_size, distance=args.distance
    ).drop(*RELATION_COLUMNS)
    write = write_join_records if args.text else store_table
    write(
        pairs_df if args.by_case or args.store else pairs_df.drop("case_id"),
        args.output,
    )
    return args.output


def _cmd_nearest(spark: SparkSession, args: argparse.Namespace) -> str:
    """find for each object of one dataset its k nearest in another"""
    knn_query = _bind_dataset_source(
        spark, args, joins.nearest_in_files, joins.nearest_stored
    )
    store_table(knn_query(args.k, args.max_distance), args.output)
    return args.output


def _cmd_range(spark: SparkSession, args: argparse.Namespace) -> str:
    """fetch the objects that meet a rectangular window"""
    range_query = _bind_dataset_source(
        spark, args, joins.window_in_files, joins.window_stored
    )
    store_table(range_query(args.window, args.predicate), args.output)
    return args.output


def _cmd_prepare(spark: SparkSession, args: argparse.Namespace) -> str:
    """validate all datasets into a table of objects and one of rejected lines"""
    prepare.prepare_datasets(spark, args.base, args.output, _parse_line_format(args))
    return args.output


def _cmd_convert(spark: SparkSession, args: argparse.Namespace) -> str:
    """convert all datasets to binary geometry"""
    prepare.convert_datasets(spark, args.base, args.output, _parse_line_format(args))
    return args.output


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> str:
    """write all datasets anew, with invalid outlines mended where they enclose any ground"""
    lines_df = read_partitioned_lines(
        spark, args.base, line_format=_parse_line_format(args)
    )
    prepare.repair_datasets(lines_df, args.output, _parse_line_format(args))
    return args.output


def _cmd_describe(spark: SparkSession, args: argparse.Namespace) -> str:
    """count each dataset's lines and objects and find its extent"""
    store_table(
        prepare.describe_datasets(spark, args.base, _parse_line_format(args)),
        args.output,
    )
    return args.output


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> str:
    """turn segmentation documents into pixel polygon files"""
    documents_df = read_json_documents(spark, args.documents)
    images_df = read_json_images(spark, args.images)
    prepare.export_polygon_files(
        documents_df, images_df, args.output, args.execution, args.case
    )
    return args.output


def _parse_comma_list(text: str) -> list[str]:
    return text.split(",")


def _add_line_format_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("format of the input lines")
    group.add_argument(
        "--delimiter", default="\t", help="between fields (default: TAB)"
    )
    group.add_argument(
        "--delimiter-is-pattern", action="store_true", help="a regular expression"
    )
    group.add_argument(
        "--shape-field", type=int, default=1, help="position of the WKT, from 0"
    )
    group.add_argument(
        "--constant-id", help="give all objects this id instead of reading one"
    )
    group.add_argument(
        "--kinds",
        type=_parse_comma_list,
        default=ID_TAB_POLYGON.kinds,
        help="WKT keywords to accept",
    )


def _add_map_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("results", help="the maps go to RESULTS/JOB_ID")
    parser.add_argument("--job-id", help="made up if not given")
    parser.add_argument("--metric", type=str.lower, choices=METRICS, default="jaccard")
    parser.add_argument(
        "--grid-size", type=int, default=GRID_SIZE, help="tiles per axis"
    )
    _add_predicate_option(parser, list(PREDICATES))
    parser.add_argument(
        "--algos", type=_parse_comma_list, help="comma-separated (default: all)"
    )
    case_group = parser.add_mutually_exclusive_group()
    case_group.add_argument(
        "--cases", type=_parse_comma_list, help="comma-separated (default: all)"
    )
    case_group.add_argument("--case-list", help="file whose lines start with a case id")
    parser.add_argument(
        "--leading-lines", type=int, help="use only so many lines of the list"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="input after which results are committed"
    )
    parser.add_argument("--cases-per-batch", type=int, default=heatmaps.CASES_PER_BATCH)


def _add_dataset_options(parser: argparse.ArgumentParser, nargs: int | str) -> None:
    parser.add_argument("datasets", nargs=nargs, help="text files, or folders of them")
    parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    parser.add_argument(
        "--store", help=f"{_STORE_HELP}; DATASETS then names algorithms in it"
    )
    parser.add_argument(
        "--by-case", action="store_true", help="each folder has a file per case"
    )
    _add_line_format_options(parser)


def _add_predicate_option(
    parser: argparse.ArgumentParser, choices: Sequence[str]
) -> None:
    parser.add_argument(
        "--predicate", type=str.lower, choices=choices, default="intersects"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tilewright", description="Compare image segmentations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    heatmap_cmd = add_command("heatmap", _cmd_heatmap)
    heatmap_cmd.add_argument("base", help=_BASE_HELP)
    _add_map_options(heatmap_cmd)
    heatmap_cmd.add_argument(
        "--whole-pixels", action="store_true", help="use the older integer grid"
    )
    _add_line_format_options(heatmap_cmd)

    binary_heatmap_cmd = add_command("binary-heatmap", _cmd_binary_heatmap)
    binary_heatmap_cmd.add_argument("store", help=_STORE_HELP)
    _add_map_options(binary_heatmap_cmd)

    join_cmd = add_command("join", _cmd_join)
    _add_dataset_options(join_cmd, "+")
    _add_predicate_option(join_cmd, JOIN_PREDICATES)
    join_cmd.add_argument("--distance", type=float, help="for the predicate dwithin")
    join_cmd.add_argument(
        "--tiling", choices=[*TILING_METHODS, "none"], default="fixed_grid"
    )
    join_cmd.add_argument(
        "--tile-size", type=int, default=joins.TILE_SIZE, help="objects per tile"
    )
    join_cmd.add_argument(
        "--text", action="store_true", help="write TAB records instead of Parquet"
    )

    nearest_cmd = add_command("nearest", _cmd_nearest)
    _add_dataset_options(nearest_cmd, 2)
    nearest_cmd.add_argument(
        "-k", type=int, required=True, help="neighbours per object"
    )
    nearest_cmd.add_argument("--max-distance", type=float, default=math.inf)

    range_cmd = add_command("range", _cmd_range)
    _add_dataset_options(range_cmd, "+")
    _add_predicate_option(range_cmd, list(PREDICATES))
    range_cmd.add_argument(
        "--window",
        type=float,
        nargs=4,
        required=True,
        metavar=("MINX", "MINY", "MAXX", "MAXY"),
    )

    loaders = {
        "prepare": _cmd_prepare,
        "convert": _cmd_convert,
        "repair": _cmd_repair,
        "describe": _cmd_describe,
    }
    for name, handler in loaders.items():
        loader_cmd = add_command(name, handler)
        loader_cmd.add_argument("base", help=_BASE_HELP)
        loader_cmd.add_argument("output", help=_OUTPUT_HELP)
        _add_line_format_options(loader_cmd)

    export_cmd = add_command("export", _cmd_export)
    export_cmd.add_argument("documents", help="JSON lines of outlines")
    export_cmd.add_argument("images", help="JSON lines of image sizes")
    export_cmd.add_argument("output", help=_OUTPUT_HELP)
    export_cmd.add_argument("--execution", help="only this execution")
    export_cmd.add_argument("--case", help="only this case")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output path."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tilewright").setLevel(logging.INFO)
    try:
        print(args.run(build_session(), args))
    except ValueError as exc:
        parser.error(str(exc))
