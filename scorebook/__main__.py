"""CLI entry point. Run ``python -m scorebook`` or pass this file to ``spark-submit``."""

from scorebook.cli import main

if __name__ == "__main__":
    main()
