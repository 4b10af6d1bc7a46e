"""Entry point for ``spark-submit`` and ``python -m roamlake``."""

from roamlake.cli import main

if __name__ == "__main__":
    main()
