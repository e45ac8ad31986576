"""CLI entry point: ``python -m freightloom.llm <job> <data_dir> [options]``."""

from freightloom.catalog import discover_jobs
from freightloom.cli import main
from freightloom.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
