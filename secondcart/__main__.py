"""CLI entry point for ``python -m secondcart`` and ``spark-submit``."""

from secondcart.cli import main

if __name__ == "__main__":
    main()
