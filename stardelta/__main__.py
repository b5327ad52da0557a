"""Entry point for ``python -m stardelta`` and for ``spark-submit``."""

from stardelta.cli import main

if __name__ == "__main__":
    main()
