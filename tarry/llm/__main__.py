"""CLI entry point for the corpus jobs: ``python -m tarry.llm JOB DATA_DIR [options]``."""

from tarry.cli import main
from tarry.jobs import discover_jobs
from tarry.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
