"""Run one corpus query: ``python -m forecastlake.llm NAME --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from forecastlake.llm import queries
from forecastlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.repetition_rules,
        queries.quality_scores,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.token_digests,
        queries.shuffled_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to Parquet, or show the first rows."""
    overview = [
        f"  {name:26}{inspect.getdoc(QUERIES[name]).splitlines()[0]}"
        for name in QUERIES
    ]
    parser = argparse.ArgumentParser(
        prog="python -m forecastlake.llm",
        epilog="\n".join(overview),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", help="new folder for the whole result; else 20 rows are shown"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
