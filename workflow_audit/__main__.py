"""CLI entry point for ``python -m workflow_audit`` and ``spark-submit``."""

from workflow_audit.cli import main

raise SystemExit(main())
