"""Run a corpus job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from boxledger.cli import build_session_parser
from boxledger.llm import jobs
from boxledger.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.page_texts,
        jobs.document_quality,
        jobs.document_duplicates,
        jobs.embedding_duplicates,
        jobs.document_fingerprints,
        jobs.personal_data_spans,
        jobs.dropout_encodings,
        jobs.packed_documents,
        jobs.training_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="boxledger.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:23}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        parents=[build_session_parser()],
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "data_dir", help="the folder that holds NAME.parquet for each table"
    )
    parser.add_argument(
        "--target", help="the new folder for the files of training_shards"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder, and do not show it"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = {"target": args.target} if args.target else {}
    if job_kwargs.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no target")
    result = job(build_session(settings=dict(args.conf)), args.data_dir, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
