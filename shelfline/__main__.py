"""CLI entry point for ``python -m shelfline`` and ``spark-submit``."""

from shelfline.cli import main

if __name__ == "__main__":
    main()
