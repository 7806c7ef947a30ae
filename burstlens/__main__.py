"""Run one job over a folder of landed tables from the command line.

    python -m burstlens region_summary /data/landed --out /data/reports/regions

or, on a cluster, ``spark-submit --py-files burstlens.zip burstlens/__main__.py
region_summary /data/landed --out /data/reports/regions``.

The output path must be new.  Without ``--out`` the first rows are printed.  ``--format`` picks the output
format (parquet, csv or json).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from burstlens import entrypoints


def jobs() -> dict[str, object]:
    """Every public job of ``burstlens.entrypoints`` taking (spark, folder)."""
    out = {}
    for name, fn in vars(entrypoints).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != entrypoints.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    listing = "\n".join(f"  {name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}" for name, fn in sorted(available.items()))
    parser = argparse.ArgumentParser(
        prog="burstlens",
        description="Run a burstlens job over landed tables.",
        epilog="jobs:\n" + listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(available), metavar="job", help="one of the jobs listed below")
    parser.add_argument("folder", help="folder holding burst_log.parquet, workbook_uploads.parquet, ...")
    parser.add_argument("--out", help="new path to write the result to instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"burstlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        writer = result.write.format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
