"""Command-line entry point for the corpus jobs: ``python -m airside.llm JOB --source FOLDER``."""

import sys

from airside import llm
from airside.cli import find_jobs, main

if __name__ == "__main__":
    sys.exit(main(jobs=find_jobs([llm])))
