"""Entry point for `python -m storelens` and for spark-submit."""

from storelens.cli import main

if __name__ == "__main__":
    main()
