"""Entry point for `python -m pricetrail.llm` and for `spark-submit`."""

from pricetrail.llm.cli import main

if __name__ == "__main__":
    main()
