"""``python -m tidemark.llm``: run one corpus operator over a data folder and save its report."""

import sys

from tidemark.catalog import get_module_jobs
from tidemark.cli import main
from tidemark.llm import queries

if __name__ == "__main__":
    sys.exit(main(available=get_module_jobs(queries)))
