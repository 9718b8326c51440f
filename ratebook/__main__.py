"""CLI entry point for `python -m ratebook` and `spark-submit ratebook/__main__.py`."""

from ratebook.cli import main

main()
