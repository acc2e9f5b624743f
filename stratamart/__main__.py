"""CLI entry point for `python -m stratamart` and spark-submit."""

from stratamart.cli import main

raise SystemExit(main())
