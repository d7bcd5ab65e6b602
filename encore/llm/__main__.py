"""Run a report on a corpus directory from the command line."""

import argparse

from encore.cli import add_job_commands, run_command
from encore.llm import queries

REPORTS = (
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.repeated_word_passages,
    queries.repeated_byte_strings,
    queries.token_round_trip,
)

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="encore.llm", description=__doc__)
    add_job_commands(
        parser.add_subparsers(required=True, metavar="REPORT"),
        {report.__name__: report for report in REPORTS},
    )
    run_command(parser.parse_args())
