"""Command line for the three jobs a deployment runs.

    python -m spikewatch.cli detect --kafka host:9092 --topic posts \\
        --baselines /data/word_baselines --archive /data/archive --out /data/scored
    python -m spikewatch.cli daily --archive /data/archive --day 2026-11-28 --out /data/daily
    python -m spikewatch.cli compact --archive /data/archive
    python -m spikewatch.cli baselines --daily /data/daily --out /data/word_baselines

``detect`` runs the archive writer and the spike detector until either stops;
checkpoints go below ``spark.checkpoint.dir``. ``daily`` reads one day of that archive and
writes its flat posts, word mentions and challenge engagement. ``baselines`` rebuilds the
baselines from those mentions, and the detector takes them up with its next micro-batch.
``compact`` merges the small files of the archive, also while ``detect`` runs.
"""

from __future__ import annotations

import argparse
from datetime import date

from spikewatch.operators import baselines as B
from spikewatch.plans import daily
from spikewatch.session import build_session, shared_root
from spikewatch.sources.archive import read_archive
from spikewatch.sources.log import stream_kafka_topic, stream_log_copy
from spikewatch.streaming import detector as D
from spikewatch.streaming.compaction import compact_archive


def _detect(spark, args) -> None:
    if args.kafka:
        source = stream_kafka_topic(spark, args.kafka, args.topic, "earliest", args.max_offsets)
    else:
        source = stream_log_copy(spark, args.log_folder)

    def load(session):
        return daily.read_baselines(session, args.baselines)

    def latest(rows):
        return B.pick_stored_baseline(rows, "latest")

    root = shared_root(spark)
    D.start_archive(
        source, args.archive, f"{args.out}_rejects", f"{root}/checkpoints/archive", processing_time=args.trigger
    )
    D.start_detector(
        source, load, args.out, f"{root}/checkpoints/detector", processing_time=args.trigger, pick_baseline=latest
    )
    spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spikewatch")
    sub = parser.add_subparsers(dest="job", required=True)
    d = sub.add_parser("detect")
    d.add_argument("--kafka")
    d.add_argument("--topic", default="posts")
    d.add_argument("--log-folder")
    d.add_argument("--max-offsets", type=int)
    d.add_argument("--baselines", required=True)
    d.add_argument("--archive", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--trigger", default="1 minute")
    y = sub.add_parser("daily")
    y.add_argument("--archive", required=True)
    y.add_argument("--day", required=True, type=date.fromisoformat)
    y.add_argument("--out", required=True)
    c = sub.add_parser("compact")
    c.add_argument("--archive", required=True)
    c.add_argument("--target-mb", type=int, default=512)
    b = sub.add_parser("baselines")
    b.add_argument("--daily", required=True)
    b.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"spikewatch-{args.job}")
    if args.job == "detect":
        _detect(spark, args)
    elif args.job == "daily":
        daily.write_daily_outputs(spark, read_archive(spark, args.archive), [args.day], args.out)
    elif args.job == "compact":
        compact_archive(spark, args.archive, args.target_mb << 20)
    else:
        daily.write_baselines(daily.read_daily_mentions(spark, args.daily), args.out)


if __name__ == "__main__":
    main()
