"""Run a corpus query: ``python -m eventmere.llm query <name> <data folder>``."""

from eventmere.cli import main
from eventmere.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
