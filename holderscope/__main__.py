"""CLI entry point for ``python -m holderscope`` and ``spark-submit``."""

from holderscope.cli import main

if __name__ == "__main__":
    main()
