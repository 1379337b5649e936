"""Entry point for ``python -m crawlsight`` and for spark-submit."""

from crawlsight.cli import main

if __name__ == "__main__":
    main()
