"""Entry point for ``python -m signalframe`` and ``spark-submit``."""

from signalframe.cli import main

if __name__ == "__main__":
    main()
