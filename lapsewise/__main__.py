"""Entry point for `python -m lapsewise` and for spark-submit."""

from lapsewise.cli import main

if __name__ == "__main__":
    main()
