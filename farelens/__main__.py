"""CLI entry point for ``python -m farelens`` and ``spark-submit``."""

from farelens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
