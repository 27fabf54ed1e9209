"""CLI entry point for `python -m redeemcast` and `spark-submit`."""

from redeemcast.cli import main

if __name__ == "__main__":
    main()
