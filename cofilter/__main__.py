"""CLI entry point. Run `python -m cofilter`, or pass this file to `spark-submit`."""

from cofilter.cli import main

if __name__ == "__main__":
    main()
