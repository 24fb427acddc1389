"""Run a lake job from the command line: ``python -m varve <job> --lake <folder> ...``."""

from varve.cli import main

raise SystemExit(main())
