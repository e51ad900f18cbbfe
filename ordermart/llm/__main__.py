"""Run a corpus query, or train the block labeller, from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermart.llm import queries
from ordermart.llm.main_text import train_labeller
from ordermart.llm.page_layouts import generate_labelled_pages
from ordermart.session import create_session

QUERIES = (
    queries.page_main_text,
    queries.document_quality,
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.personal_data_report,
    queries.document_token_counts,
    queries.packing_plan,
    queries.token_record_audit,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = [(query.__name__, query.__doc__, query) for query in QUERIES]
    commands.append(
        ("train-labeller", "Train the block labeller and save it as a file.", None)
    )
    for name, description, query in commands:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("data", help="the folder that holds the corpus tables")
        subparser.add_argument("output", help="a new path for the result")
        subparser.set_defaults(query=query)
        if query is queries.token_record_audit:
            subparser.add_argument("target", help="a new folder for the record files")
    options = vars(parser.parse_args(argv))
    query, data_dir, output_path = (
        options.pop(name) for name in ("query", "data", "output")
    )

    spark = SparkSession.getActiveSession() or create_session("ordermart-corpus")
    if query:
        query(spark, data_dir, **options).write.parquet(output_path)
    else:
        train_labeller(
            generate_labelled_pages(queries.read_table(spark, data_dir, "documents"))
        ).save(output_path)


if __name__ == "__main__":
    main()
