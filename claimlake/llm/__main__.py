"""``python -m claimlake.llm JOB DATA_DIR OUTPUT``: run one corpus job and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimlake.llm import queries
from claimlake.session import session_builder

JOBS = {
    "substring-dedup": queries.repeated_substrings,
    "line-dedup": queries.repeated_line_chunks,
    "near-duplicates": queries.near_duplicates,
    "decontamination": queries.benchmark_contamination,
    "url-filter": queries.url_verdicts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "token-counts": queries.document_token_counts,
    "mixing": queries.source_mixture,
    "vector-search": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    job_descriptions = "\n".join(
        f"{name:18}{job.__doc__}" for name, job in JOBS.items()
    )
    parser = ArgumentParser(
        prog="claimlake.llm",
        epilog=job_descriptions,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        spark or session_builder().getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
