"""Run one corpus job and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from flightmart.llm.jobs import JOBS
from flightmart.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m flightmart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--result", required=True, help="new folder for the job's rows"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            job_parser.add_argument(f"--{option.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    source_dir = options.pop("source")
    output_dir = options.pop("result")
    job(build_session(), source_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
