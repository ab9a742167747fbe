"""Command-line entry point for the corpus jobs: ``python -m patronage.llm JOB --input FOLDER``."""

from patronage.cli import main
from patronage.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
