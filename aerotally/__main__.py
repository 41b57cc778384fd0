"""Entry point for ``python -m aerotally`` and for ``spark-submit``."""

from aerotally.cli import main

if __name__ == "__main__":
    main()
