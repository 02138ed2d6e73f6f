"""CLI entry point for the corpus jobs: ``python -m impactband.llm JOB DATA_DIR [options]``."""

from impactband.cli import main
from impactband.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(modules=[queries]))
