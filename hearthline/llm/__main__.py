"""Run one corpus job on a data folder, and store its result as Parquet in OUT/JOB."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from hearthline.llm.jobs import JOBS
from hearthline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    summaries = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "hearthline.llm",
        description=__doc__,
        epilog=summaries,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("out", metavar="OUT")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {"out": args.out} if "out" in inspect.signature(job).parameters else {}
    job(build_session(), args.data_dir, **options).write.parquet(
        f"{args.out}/{args.job}"
    )


if __name__ == "__main__":
    main()
