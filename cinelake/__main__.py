"""Command line: run a query job, the batch build, a refresh or ingestion.

    python -m cinelake build SOURCE_DIR OUTPUT_ROOT [--partitions N]
    python -m cinelake query NAME SOURCE_DIR [--output PATH] [--show N]
    python -m cinelake refresh-ratings SOURCE_DIR STATE_ROOT [--batch-column NAME]
    python -m cinelake refresh-titles SOURCE_DIR MOVIE_PATH
    python -m cinelake refresh-model SOURCE_DIR OUTPUT_ROOT [--partitions N]
    python -m cinelake ingest DUMP_DIR PARQUET_DIR [--partitions N]

On a cluster, ship the package and submit this file:
``spark-submit --py-files cinelake.zip cinelake/__main__.py build ...``. ``query`` writes the
result as Parquet to ``--output`` when given, otherwise shows ``--show``
rows; any function of :mod:`cinelake.plans.jobs` taking
``(spark, source_dir)`` is a valid NAME.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cinelake.plans import jobs
from cinelake.plans.build import build_film_model_job
from cinelake.plans.ingest import ingest_dumps
from cinelake.plans.refresh import incremental_rating_refresh_job, refresh_film_model, weekly_title_refresh_job
from cinelake.session import build_session
from cinelake.sources import Sources


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in {"open_sources", "register_model_views"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="read, build, check and write the six model tables")
    build.add_argument("source_dir")
    build.add_argument("output_root")
    build.add_argument("--partitions", type=int, default=3,
                       help="range partitions (files) per written table; size for ~256 MB files")
    query = sub.add_parser("query", help="run one query job")
    query.add_argument("name", choices=job_names())
    query.add_argument("source_dir")
    query.add_argument("--output")
    query.add_argument("--show", type=int, default=20)
    refresh = sub.add_parser("refresh-ratings", help="merge all site ratings into kept rating state")
    refresh.add_argument("source_dir")
    refresh.add_argument("state_root")
    refresh.add_argument("--batch-column", help="column of the ratings that names a row's batch, such as its arrival date")
    titles = sub.add_parser("refresh-titles", help="merge the current catalogue into a written movie table")
    titles.add_argument("source_dir")
    titles.add_argument("movie_path")
    model = sub.add_parser("refresh-model", help="bring all six written model tables up to date with the sources")
    model.add_argument("source_dir")
    model.add_argument("output_root")
    model.add_argument("--partitions", type=int, default=3, help="range partitions (files) per written table")
    ingest = sub.add_parser("ingest", help="convert raw dump files into Parquet source tables")
    ingest.add_argument("dump_dir")
    ingest.add_argument("parquet_dir")
    ingest.add_argument("--partitions", type=int)
    args = parser.parse_args(argv)

    spark = build_session("cinelake")
    if args.command == "build":
        build_film_model_job(spark, args.source_dir, args.output_root, args.partitions).show(truncate=False)
    elif args.command == "query":
        result = getattr(jobs, args.name)(spark, args.source_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "ingest":
        ingest_dumps(spark, args.dump_dir, args.parquet_dir, args.partitions).show(truncate=False)
    elif args.command == "refresh-model":
        refresh_film_model(Sources(spark, args.source_dir), args.output_root, args.partitions).show(truncate=False)
    elif args.command == "refresh-titles":
        weekly_title_refresh_job(spark, args.source_dir, args.movie_path).show(truncate=False)
    else:
        incremental_rating_refresh_job(spark, args.source_dir, args.state_root, args.batch_column).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
