"""Command-line entry point for the text jobs: ``python -m rowsieve.llm JOB FOLDER [--save FOLDER]``."""

import sys

from rowsieve.cli import main
from rowsieve.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.language_report,
        jobs.quality_rule_report,
        jobs.quality_sample,
        jobs.toxicity_report,
        jobs.license_report,
        jobs.secret_report,
        jobs.near_duplicate_report,
        jobs.contamination_report,
        jobs.source_mix_report,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
