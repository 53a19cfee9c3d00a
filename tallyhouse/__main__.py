"""Run a job from the command line: ``python -m tallyhouse JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from tallyhouse.jobs import Job, all_jobs
from tallyhouse.session import start_session

JOB_OPTIONS = ("location", "load_time", "seed")


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    purposes = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        epilog="\n".join(["jobs:", *purposes]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--location", help="where the job keeps its tables (default: a new folder)"
    )
    parser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="the time of a load"
    )
    parser.add_argument("--seed", type=int, help="the seed of a generator")
    parser.add_argument(
        "--output", help="a new folder for the result (default: show it)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = _parser(jobs)
    arguments = parser.parse_args(argv)
    job = jobs[arguments.job]
    given = vars(arguments)
    options = {name: given[name] for name in JOB_OPTIONS if given[name] is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{arguments.job} takes no --{name.replace('_', '-')}")

    result = job(start_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
