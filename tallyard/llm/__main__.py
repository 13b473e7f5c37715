"""Run a corpus job: ``python -m tallyard.llm JOB DATA_DIR``."""

from tallyard import cli
from tallyard.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.get_module_jobs(jobs))
