"""Launcher for spark-submit: ``spark-submit --py-files forecourt.zip forecourt_job.py JOB FOLDER``."""

from forecourt.cli import main

if __name__ == "__main__":
    main()
