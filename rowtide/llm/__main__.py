"""Run one of the corpus jobs: `python -m rowtide.llm JOB CORPUS_DIR --save FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rowtide.cli import add_job_subcommands, run_command
from rowtide.llm import jobs

JOBS = (
    jobs.page_main_text,
    jobs.archived_payloads,
    jobs.quality_scores,
    jobs.fingerprints,
    jobs.near_duplicate_classes,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.secret_findings,
    jobs.token_counts,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="rowtide.llm", description="Prepare a text corpus for training."
    )
    add_job_subcommands(parser, {job.__name__: job for job in JOBS})
    run_command(parser, argv)


if __name__ == "__main__":
    main()
