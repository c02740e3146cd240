"""Run a corpus job and write its result as Parquet: ``python -m stockloom.llm JOB --data DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stockloom.jobs import accepts, discover_jobs
from stockloom.llm import queries
from stockloom.session import build_session
from stockloom.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job. Spark config comes from ``spark-submit`` or ``spark-defaults.conf``."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="stockloom.llm", description="Corpus preparation on Apache Spark."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the job's files and its result"
    )
    options = parser.parse_args(argv)
    job = jobs[options.job]
    job_args = (
        [options.data, options.output] if accepts(job, "output_dir") else [options.data]
    )
    write_table(
        job(build_session(), *job_args),
        f"{options.output}/results/{options.job}.parquet",
    )


if __name__ == "__main__":
    main()
