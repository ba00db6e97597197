"""Entry point for `python -m vanewatch` and `spark-submit`."""

from vanewatch.cli import main

if __name__ == "__main__":
    main()
