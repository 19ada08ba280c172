"""Command-line entry points for the three refresh stages.

    python -m demandcast features --tables DIR --work DIR [--cap N]
    python -m demandcast train --work DIR [--batch-id ID]
    python -m demandcast predict --work DIR

Each stage is a separate process that reads only what earlier stages wrote under ``--work``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from demandcast.plans import refresh


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="demandcast")
    sub = parser.add_subparsers(dest="stage", required=True)
    features = sub.add_parser("features", help="build and write the feature table")
    features.add_argument("--tables", required=True)
    features.add_argument("--work", required=True)
    features.add_argument("--cap", type=int, default=0, help="read only the first N lines of every file; 0 reads all")
    train = sub.add_parser("train", help="train and log the three models")
    train.add_argument("--work", required=True)
    train.add_argument("--batch-id")
    predict = sub.add_parser("predict", help="score the latest rows with the newest batch's winner")
    predict.add_argument("--work", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"demandcast-{args.stage}").getOrCreate()
    if args.stage == "features":
        print(refresh.feature_stage(spark, args.tables, args.work, args.cap or None))
    elif args.stage == "train":
        print(refresh.training_stage(spark, args.work, args.batch_id))
    else:
        print(refresh.prediction_stage(spark, args.work).count(), "predictions written")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
