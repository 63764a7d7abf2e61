"""Entry point for ``python -m viatica`` and ``spark-submit``."""

from viatica.cli import main

if __name__ == "__main__":
    main()
