"""CLI entry point that runs one corpus job and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from comeback.llm import jobs
from comeback.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser(
        prog="python -m comeback.llm",
        epilog="\n".join(
            f"{name:22} {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("input", help="folder with the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
