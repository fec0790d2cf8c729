"""Entry point for ``python -m rentledger``, also usable as the application file for ``spark-submit``."""

from rentledger.cli import main

if __name__ == "__main__":
    main()
