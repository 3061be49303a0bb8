"""``python -m forecourt JOB FOLDER``: run one job (see ``forecourt.cli``)."""

from forecourt.cli import main

main()
