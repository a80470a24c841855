"""CLI entry point for ``python -m riskgate`` and ``spark-submit``."""

from riskgate.cli import main

if __name__ == "__main__":
    main()
