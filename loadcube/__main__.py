"""Entry point for `python -m loadcube` and `spark-submit`."""

from loadcube.cli import main

if __name__ == "__main__":
    main()
