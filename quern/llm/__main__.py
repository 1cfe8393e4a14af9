"""CLI entry point for the corpus jobs: ``python -m quern.llm <job> --option value``."""

from quern.cli import jobs_in, main
from quern.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
