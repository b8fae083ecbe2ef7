"""The corpus jobs as commands: ``python -m revspine.llm JOB --source-dir DIR ...``."""

import sys

from revspine.cli import main
from revspine.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
