"""Command-line interface for corpus reports. See ``python -m tallyward.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyward.llm import queries
from tallyward.session import CHECKPOINT_DIR_KEY, build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.toxicity_scores,
        queries.jaccard_components,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.document_token_counts,
        queries.bpe_round_trip,
        queries.packed_sequences,
        queries.embedding_neighbors,
        queries.embedding_codes,
        queries.url_verdicts,
        queries.spelling_groups,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    summaries = {
        name: report.__doc__.splitlines()[0] for name, report in REPORTS.items()
    }
    parser = argparse.ArgumentParser(
        prog="tallyward.llm",
        epilog="".join(f"{name:24}{summary}\n" for name, summary in summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of those below"
    )
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    parser.add_argument("--shared-folder", help=f"sets {CHECKPOINT_DIR_KEY}")
    options = parser.parse_args(argv)
    spark_conf = (
        {CHECKPOINT_DIR_KEY: options.shared_folder} if options.shared_folder else {}
    )
    result = REPORTS[options.report](
        spark or build_session(settings=spark_conf), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
