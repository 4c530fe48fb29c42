"""CLI entry point for ``python -m cabmeter`` and ``spark-submit``."""

from cabmeter.cli import main

if __name__ == "__main__":
    main()
