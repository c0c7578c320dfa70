"""CLI entry point for ``python -m basketrec`` and ``spark-submit``."""

from basketrec.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
