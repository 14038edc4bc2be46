"""Entry point for running a job with ``python -m crowdlens`` or spark-submit."""

from crowdlens.cli import main

if __name__ == "__main__":
    main()
