"""Command line: run a load profile or a stream on a cluster.

    spark-submit encore/__main__.py lake --songs s3a://b/song_data --logs s3a://b/log_data --out s3a://b/star
    python -m encore oltp --songs ... --logs ... --out ... [--stored-users path ...]
    python -m encore stream-songplays --songs ... --landing ... --table ... --checkpoint ...

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever spark-submit configured.
Each load prints the row count of every table it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from encore.operators.dimensions import songs_distinct
from encore.operators.sinks import TableStore
from encore.plans import lake, lookup, oltp, refresh, warehouse
from encore.sources.files import read_song_tree
from encore.streaming import session_items, songplays, users


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="encore", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("lake", "warehouse", "refresh", "oltp"):
        s = sub.add_parser(name, help=f"run the {name} star load")
        s.add_argument("--songs", required=True, help="root of the song catalogue files")
        s.add_argument("--logs", required=True, help="root of the activity log files")
        s.add_argument("--out", required=True, help="root of the star tables")
        if name == "warehouse":
            s.add_argument("--append", action="store_true", help="append instead of resetting first")
        if name == "oltp":
            for t in ("users", "songs", "artists"):
                s.add_argument(f"--stored-{t}", help=f"Parquet {t} of an earlier load, seeding a new star")
    s = sub.add_parser("lookup", help="build the CSV extract and the keyed lookup tables")
    s.add_argument("--csv", required=True, help="root of the daily CSV files")
    s.add_argument("--out", required=True)
    s.add_argument("--buckets", type=int, default=64)
    for name, helptext in (("stream-songplays", "append the lake fact as log files land"),
                           ("stream-users", "upsert users as log files land"),
                           ("stream-session-items", "upsert the session-item table as CSV files land")):
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--landing", required=True, help="folder the daily files land in")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--once", action="store_true", help="process what has landed, then stop")
        s.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
        if name == "stream-songplays":
            s.add_argument("--songs", required=True)
            s.add_argument("--table", required=True)
        else:
            s.add_argument("--out", required=True, help="root of the kept table")
        if name == "stream-users":
            s.add_argument("--stored-users", required=True)
    return p


def _report(store: TableStore, names: list[str]) -> None:
    for n in names:
        print(f"{n}\t{store.read(n).count()}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    star = ["songplays", "users", "songs", "artists", "time"]
    if args.command == "lake":
        _report(lake.build_lake_star(spark, args.songs, args.logs, args.out), star)
    elif args.command == "warehouse":
        _report(warehouse.load_warehouse_star(spark, args.songs, args.logs, args.out,
                                              reset=not args.append), star)
    elif args.command == "refresh":
        _report(refresh.reload_refresh_star(spark, args.songs, args.logs, args.out), star)
    elif args.command == "oltp":
        stored = {t: spark.read.parquet(getattr(args, f"stored_{t}"))
                  for t in ("users", "songs", "artists") if getattr(args, f"stored_{t}")}
        _report(oltp.merge_oltp_star(spark, args.songs, args.logs, args.out, stored=stored), star)
    elif args.command == "lookup":
        store = lookup.build_lookup_tables(spark, args.csv, args.out, buckets=args.buckets)
        print(f"extract\t{lookup.read_extract(store).count()}")
        _report(store, ["session_item", "user_session", "song_listeners"])
    else:
        if args.command == "stream-songplays":
            songs = songs_distinct(read_song_tree(spark, args.songs, position=False))
            query = songplays.start_songplays_stream(spark, args.landing, songs, args.table,
                                                     args.checkpoint, args.max_files, args.once)
        elif args.command == "stream-users":
            query = users.start_users_stream(spark, args.landing, TableStore(spark, args.out),
                                             spark.read.parquet(args.stored_users), args.checkpoint,
                                             args.max_files, args.once)
        else:
            query = session_items.start_session_item_stream(
                spark, args.landing, TableStore(spark, args.out), args.checkpoint, args.max_files,
                available_now=args.once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
