"""CLI entry point for ``python -m hearthbook`` or ``spark-submit``."""

from hearthbook.cli import main

raise SystemExit(main())
