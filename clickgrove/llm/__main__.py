"""Run a corpus job from the command line: ``python -m clickgrove.llm JOB DATA_DIR``."""

from clickgrove.cli import main
from clickgrove.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
