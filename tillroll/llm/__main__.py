"""Run a corpus query from the command line: ``python -m tillroll.llm NAME DATA_DIR [RESULT]``."""

import sys

from tillroll.cli import run_query_command
from tillroll.llm import queries

if __name__ == "__main__":
    sys.exit(run_query_command("tillroll.llm", queries))
