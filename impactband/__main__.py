"""Entry point for ``python -m impactband`` and ``spark-submit``."""

from impactband.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
