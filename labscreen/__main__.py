"""Entry point for ``python -m labscreen`` and for spark-submit."""

from labscreen.cli import main

if __name__ == "__main__":
    main()
