"""Run a corpus job from the command line: ``python -m shelfrank.llm JOB DATA_DIR [options]``."""

from shelfrank.cli import main
from shelfrank.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
