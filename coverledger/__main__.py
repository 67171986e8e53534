"""CLI entry point for ``python -m coverledger``."""

from coverledger.cli import main

if __name__ == "__main__":
    main()
