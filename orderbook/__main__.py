"""Entry point for ``python -m orderbook`` and ``spark-submit``."""

from orderbook.cli import main

if __name__ == "__main__":
    main()
