"""Entry point for `python -m vitrine` and for `spark-submit vitrine/__main__.py`."""

from vitrine.cli import main

if __name__ == "__main__":
    main()
