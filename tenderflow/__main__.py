"""Entry point: run ``python -m tenderflow <command>`` or pass this file to ``spark-submit``."""

from tenderflow.cli import main

if __name__ == "__main__":
    main()
