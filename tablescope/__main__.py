"""Command line: profile CSV files by path and write one JSON document per file.

    python -m tablescope <path> <output folder> [--glob '*.csv'] [--master local[*]]

Each document is what the upload endpoint returns for one file:
{success, filename, profile} or {success, error}. The documents are written
by Spark as JSON lines into the output folder; nothing is collected.
"""

from __future__ import annotations

import argparse

from tablescope.plans.files import profile_files, profile_to_json
from tablescope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablescope", description="Profile CSV files with Spark.")
    parser.add_argument("path", help="a CSV file or a folder searched recursively")
    parser.add_argument("out", help="folder to write the JSON documents to (must not exist)")
    parser.add_argument("--glob", default="*.csv", help="file name pattern (default: *.csv)")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    docs = profile_to_json(profile_files(spark, args.path, args.glob))
    docs.select("json").write.text(args.out)


if __name__ == "__main__":
    main()
