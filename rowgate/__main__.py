"""Entry point for `python -m rowgate` and for `spark-submit`."""

from rowgate.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
