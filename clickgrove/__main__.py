"""Run a job from the command line: ``python -m clickgrove JOB DATA_DIR [options]``."""

from clickgrove.cli import main

if __name__ == "__main__":
    main()
