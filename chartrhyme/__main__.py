"""Entry point for `python -m chartrhyme` and for `spark-submit`."""

from chartrhyme.cli import main

if __name__ == "__main__":
    main()
