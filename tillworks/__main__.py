"""Entry point for ``python -m tillworks``. Can also be passed to ``spark-submit``."""

from tillworks.cli import main

if __name__ == "__main__":
    main()
