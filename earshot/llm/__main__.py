"""Run one corpus job over a data folder."""

import argparse
from collections.abc import Sequence

from earshot.llm.jobs import JOBS
from earshot.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected job."""
    parser = argparse.ArgumentParser(prog="earshot.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", required=True, help="new folder for the result, as Parquet"
    )
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.data).write.parquet(arguments.save)


if __name__ == "__main__":
    main()
