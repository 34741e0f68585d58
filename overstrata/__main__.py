"""CLI entry point for ``python -m overstrata`` and ``spark-submit``."""

from overstrata.cli import main

if __name__ == "__main__":
    main()
