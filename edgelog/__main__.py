"""Entry point for ``python -m edgelog``."""

from edgelog.cli import main

if __name__ == "__main__":
    main()
