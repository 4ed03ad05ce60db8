"""``python -m songlake [--documented | --publish] INPUT_ROOT OUTPUT_ROOT``: load the raw files into the
star schema. ``python -m songlake --restore OUTPUT_ROOT``: go back to the version published before."""

from __future__ import annotations

import argparse

from songlake.plans.documented import refresh_documented_schema
from songlake.plans.pipeline import refresh_star_schema
from songlake.plans.publish import publish_refresh, restore_previous
from songlake.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="songlake", description="Load song_data/ and log_data/ JSON into the five star-schema tables.")
    parser.add_argument("input_root", nargs="?", help="URI of the folder that holds song_data/ and log_data/")
    parser.add_argument("output_root", help="URI of the folder for the tables")
    kind = parser.add_mutually_exclusive_group()
    kind.add_argument("--documented", action="store_true", help="write unique keys, songplay_id and the documented column names")
    kind.add_argument("--publish", action="store_true", help="write a new version that readers see once all its tables are complete")
    kind.add_argument("--restore", action="store_true", help="make the version published before the current one current again")
    args = parser.parse_args()
    if args.restore == (args.input_root is not None):
        parser.error("a load needs INPUT_ROOT and OUTPUT_ROOT, --restore needs OUTPUT_ROOT alone")
    spark = build_session()
    if args.restore:
        print(restore_previous(spark, args.output_root))
    else:
        refresh = refresh_documented_schema if args.documented else publish_refresh if args.publish else refresh_star_schema
        refresh(spark, args.input_root, args.output_root).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
