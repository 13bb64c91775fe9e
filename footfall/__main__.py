"""Entry point for ``python -m footfall``, also usable as a ``spark-submit`` script."""

from footfall.cli import main

if __name__ == "__main__":
    main()
