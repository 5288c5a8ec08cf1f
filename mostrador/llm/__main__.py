"""The command line of the corpus jobs: ``python -m mostrador.llm JOB DATA_DIR [--report-dir DIR]``."""

from mostrador import cli
from mostrador.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs(jobs))
