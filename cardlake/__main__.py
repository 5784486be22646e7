"""Run one job from the command line.

    python -m cardlake plans.analytics:top_states_job /data/raw --show 10
    python -m cardlake plans.loading:card_data_load /data/raw --master local[8]
    python -m cardlake plans.billing:bill_totals_job /data/raw --save /data/out/bill_totals
    python -m cardlake plans.billing:card_bill /data/raw --set card=4000000000000001 --set month=201807

JOB names a function ``module:function`` inside the package that takes
(spark, source_dir) and returns a DataFrame; ``--set`` gives its further
arguments. Without ``--save`` the first rows
are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import typing

from cardlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module:function inside cardlake, e.g. plans.analytics:top_states_job")
    parser.add_argument("source_dir", help="folder holding the raw tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--save", default=None, help="write the whole result as Parquet to this path")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"cardlake.{module_name}"), func_name)
    given = dict(pair.split("=", 1) for pair in args.set)
    whole = {name for name, kind in typing.get_type_hints(job).items() if kind is int or int in typing.get_args(kind)}
    spark = build_session(master=args.master)
    result = job(spark, args.source_dir, **{name: int(value) if name in whole else value for name, value in given.items()})
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
