"""Entry point for ``python -m partyloom`` and ``spark-submit``."""

from partyloom.cli import main

if __name__ == "__main__":
    main()
