"""Run one job: ``python -m patronage JOB --input FOLDER [--output FOLDER]``."""

from patronage.cli import main

if __name__ == "__main__":
    main()
