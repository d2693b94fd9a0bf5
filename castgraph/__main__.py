"""Run the command line with ``python -m castgraph`` or ``spark-submit``."""

from castgraph.cli import main

main()
