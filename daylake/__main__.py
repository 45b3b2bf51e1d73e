"""Run a job of the catalog: ``python -m daylake NAME ROOT [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from daylake.catalog import jobs
from daylake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="daylake", description=__doc__)
    parser.add_argument("name", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="also write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = build_session(f"daylake-{args.name}", master=args.master)
    df = jobs()[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
