"""Run one corpus job: ``python -m tillworks.llm <job> <source> [<target>]``."""

from tillworks import cli
from tillworks.llm.jobs import JOBS

if __name__ == "__main__":
    cli.main(jobs=JOBS)
