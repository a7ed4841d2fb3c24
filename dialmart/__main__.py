"""CLI entry point for `python -m dialmart` and `spark-submit dialmart/__main__.py`."""

from dialmart.cli import main

if __name__ == "__main__":
    main()
