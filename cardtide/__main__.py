"""Entry point for ``python -m cardtide`` and ``spark-submit``."""

from cardtide.cli import main

if __name__ == "__main__":
    main()
