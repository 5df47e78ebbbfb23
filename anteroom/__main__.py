"""Entry point for ``python -m anteroom`` and ``spark-submit``."""

from anteroom.cli import main

if __name__ == "__main__":
    main()
