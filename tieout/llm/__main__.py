"""CLI entry point for running a corpus job: ``python -m tieout.llm JOB CORPUS_FOLDER``."""

from tieout.cli import main
from tieout.jobs.registry import discover_jobs
from tieout.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
