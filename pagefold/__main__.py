"""Entry point for ``python -m pagefold`` and for ``spark-submit``."""

from pagefold.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
