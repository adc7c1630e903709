"""Entry point for ``python -m linernotes.llm``, with one subcommand per corpus job."""

from linernotes.cli import main
from linernotes.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, purpose="Text corpus jobs for Spark.")
