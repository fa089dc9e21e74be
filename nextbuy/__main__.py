"""Entry point for ``python -m nextbuy`` and ``spark-submit``."""

from nextbuy.cli import main

if __name__ == "__main__":
    main()
