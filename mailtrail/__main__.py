"""CLI entry point. Run with `python -m mailtrail`, or pass this file to `spark-submit`."""

from mailtrail.cli import main

if __name__ == "__main__":
    main()
