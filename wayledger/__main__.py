"""Entry point for ``python -m wayledger``."""

from wayledger.cli import main

raise SystemExit(main())
