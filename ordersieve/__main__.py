"""CLI entry point for ``python -m ordersieve`` and ``spark-submit``."""

from ordersieve.cli import main

if __name__ == "__main__":
    main()
