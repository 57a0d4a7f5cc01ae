"""Runs a corpus job from the command line: ``python -m sparkwrangle.llm <job> data_dir=<folder> [key=value ...]``."""

import sys

from sparkwrangle.cli import collect_jobs, main
from sparkwrangle.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=collect_jobs(jobs)))
