"""Connected components of large graphs, on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skerry import comparison
from skerry.jobs.registry import JOBS
from skerry.operators.components import METHODS, connected_components
from skerry.operators.resumable import label_with_checkpoints
from skerry.plans.limits import IterationLimitError
from skerry.plans.scratch import Scratch
from skerry.session import build_session
from skerry.sources.catalog import label_catalog
from skerry.sources.edge_lists import EdgeListError, read_edge_list, write_edge_list
from skerry.sources.generators import graph_file_name, generate_graph

# Three scale-free graphs of growing size, and the worst case for diameter.
STANDARD_GRAPHS = (
    comparison.GraphRequest("SmallWorld_1000", "scale_free", 1_000, 5_000),
    comparison.GraphRequest("SmallWorld_10k", "scale_free", 10_000, 50_000),
    comparison.GraphRequest("SmallWorld_100k", "scale_free", 100_000, 500_000),
    comparison.GraphRequest("LineGraph_1000", "line", 1_000),
)


def label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label one edge list, and write OUTPUT/labels as Parquet."""
    edges = read_edge_list(spark, args.edge_list)
    result = connected_components(
        edges, method=args.method, include_roots=args.include_roots
    )
    result.labels.write.parquet(f"{args.output}/labels", args.mode)


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label one edge list such that, after any stop, the same command continues from the state in OUTPUT."""
    label_with_checkpoints(spark, args.output, read_edge_list(spark, args.edge_list))


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label several edge lists in one job. Missing or malformed ones are listed in OUTPUT/refused.json."""
    label_catalog(spark, dict(args.graph), args.output)


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Time the labelling methods, and write OUTPUT/results as CSV."""
    graphs = {
        **comparison.build_synthetic_loaders(
            spark, STANDARD_GRAPHS if args.standard_graphs else (), args.output
        ),
        **comparison.build_edge_list_loaders(spark, dict(args.graph)),
    }
    run = comparison.resume_comparison if args.resume else comparison.compare_methods
    run(spark, graphs, args.output, args.methods).show(
        len(graphs) * len(args.methods), truncate=False
    )


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic graph to OUTPUT as an edge list."""
    edges = generate_graph(spark, args.kind, args.nodes, args.edges)
    write_edge_list(
        edges, f"{args.output}/{graph_file_name(args.kind, args.nodes, args.edges)}"
    )


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables, and write OUTPUT/result as Parquet."""
    function = JOBS[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(function).parameters
        else {}
    )
    function(spark, args.data_dir, **options).write.parquet(
        f"{args.output}/result", args.mode
    )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skerry", description=__doc__)
    repeatable = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
        **repeatable,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function, **options) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__,
            help=function.__doc__,
            description=function.__doc__,
            **options,
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.set_defaults(run=function)
        return command

    mode = {
        "choices": ("error", "overwrite"),
        "default": "error",
        "help": "what to do if the table exists",
    }

    command = add(label)
    command.add_argument("--mode", **mode)
    command.add_argument("edge_list", help="a text file, a folder of them or a glob")
    command.add_argument("--method", choices=METHODS, default=METHODS[0])
    command.add_argument(
        "--include-roots",
        action="store_true",
        help="give each component's smallest node a row too",
    )

    add(resume).add_argument(
        "edge_list", help="a text file, a folder of them or a glob"
    )

    add(catalog).add_argument(
        "--graph",
        metavar="NAME=PATH",
        required=True,
        help="may be repeated",
        **repeatable,
    )

    command = add(compare)
    command.add_argument(
        "--graph",
        metavar="NAME=PATH",
        help="an edge list; may be repeated",
        **repeatable,
    )
    command.add_argument(
        "--standard-graphs",
        action="store_true",
        help="also build and use four synthetic graphs",
    )
    command.add_argument(
        "--methods", nargs="+", choices=METHODS, default=comparison.COMPARED_METHODS
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="store each record, and skip the runs that have one",
    )

    command = add(generate)
    command.add_argument("kind", choices=("line", "scale_free"))
    command.add_argument("nodes", type=int)
    command.add_argument(
        "edges",
        type=int,
        nargs="?",
        help="about how many edges a scale-free graph gets",
    )

    listing = "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in JOBS.items()
    )
    command = add(
        job,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("--mode", **mode)
    command.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    command.add_argument("data_dir", help="the folder with the Parquet tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skerry").setLevel(logging.INFO)
    try:
        with build_session(
            f"skerry {args.run.__name__}", dict(args.conf)
        ) as spark, Scratch(spark):
            args.run(spark, args)
    except (EdgeListError, IterationLimitError) as error:
        raise SystemExit(f"skerry: {error}") from None
