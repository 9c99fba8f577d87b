"""Entry point for `python -m newsframe` and `spark-submit`."""

from newsframe.cli import main

if __name__ == "__main__":
    main()
