"""CLI entry point for `python -m ratebook`."""

from ratebook.cli import main

raise SystemExit(main())
