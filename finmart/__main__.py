"""CLI entry point for ``python -m finmart`` and ``spark-submit``."""

from finmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
