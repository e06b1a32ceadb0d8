"""Entry point for ``python -m clientloom`` and ``spark-submit``."""

from clientloom.cli import main

if __name__ == "__main__":
    main()
