"""Entry point for ``python -m macroloom`` and for ``spark-submit``."""

from macroloom.cli import main

if __name__ == "__main__":
    main()
