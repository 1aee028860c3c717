"""Entry point for `python -m rowtide` and spark-submit."""

from rowtide.cli import main

if __name__ == "__main__":
    main()
