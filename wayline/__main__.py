"""``python -m wayline``: the command-line job runner."""

from wayline.cli import main

raise SystemExit(main())
