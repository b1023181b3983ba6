"""Command-line entry points for the scheduled jobs.

    python -m txnlake.plans.cli publish [--limit N]
    python -m txnlake.plans.cli bronze [--continuous [--every "1 minute"]]
    python -m txnlake.plans.cli live [--continuous]
    python -m txnlake.plans.cli silver
    python -m txnlake.plans.cli gold
    python -m txnlake.plans.cli refresh
    python -m txnlake.plans.cli train
    python -m txnlake.plans.cli score [--version V]

Locations and the topic come from environment variables (see
``txnlake.plans.settings``).  Continuous jobs run until SIGTERM or SIGINT.  The Spark session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from txnlake.plans.gold import build_gold
from txnlake.plans.publish import publish_job
from txnlake.plans.refresh import Refresh, TaskFailed
from txnlake.plans.settings import Settings
from txnlake.plans.silver import silver_job
from txnlake.plans.training import batch_score, train_fraud_model
from txnlake.sources.tables import load_table
from txnlake.streaming.bronze import BronzeTarget, keep_ingesting, run_bronze_ingest
from txnlake.streaming.running import run_until, stop_on_signals
from txnlake.streaming.scores import LiveTables, score_available, start_alerting, start_scoring

log = logging.getLogger("txnlake")


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"txnlake-{name}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnlake")
    sub = parser.add_subparsers(dest="job", required=True)
    pub = sub.add_parser("publish", help="replay the export onto the topic")
    pub.add_argument("--limit", type=int, default=0, help="first N lines; 0 means all")
    bronze = sub.add_parser("bronze", help="land the topic in Bronze until caught up")
    bronze.add_argument("--continuous", action="store_true", help="keep landing records until stopped")
    bronze.add_argument("--every", default=None, help="time between micro-batches of a continuous run")
    live = sub.add_parser("live", help="score what is on the topic with the registered model")
    live.add_argument("--continuous", action="store_true", help="keep scoring until stopped")
    sub.add_parser("silver", help="rebuild Silver from the whole Bronze table")
    sub.add_parser("gold", help="write the four Gold tables")
    sub.add_parser("refresh", help="check Bronze, then rebuild Silver, predictions and Gold")
    sub.add_parser("train", help="train, log and register the fraud models")
    score = sub.add_parser("score", help="score Silver with a registered model")
    score.add_argument("--version", default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    settings = Settings.from_env()
    spark = _session(args.job)
    fmt = settings.table_format
    if args.job == "publish":
        settings.require("csv_path")
        sent = publish_job(spark, settings.csv_path, settings.topic_handle(), args.limit, settings.csv_line_no)
        log.info("published %d events", sent)
    elif args.job == "bronze":
        settings.require("bronze_path", "bronze_checkpoint")
        target = BronzeTarget(settings.bronze_path, settings.bronze_checkpoint, fmt, settings.bronze_earlier)
        if args.continuous:
            with stop_on_signals() as stop:
                keep_ingesting(spark, settings.topic_handle(), target, stop, args.every)
            return 0
        batches = run_bronze_ingest(spark, settings.topic_handle(), target)
        log.info("bronze caught up after %d micro-batches", batches)
    elif args.job == "live":
        settings.require("model_root", "live_root")
        tables, topic = LiveTables.under(settings.live_root), settings.topic_handle()
        if args.continuous:
            with stop_on_signals() as stop:
                run_until(stop, start_scoring(spark, topic, tables, settings.model_root), start_alerting(spark, tables))
        else:
            score_available(spark, topic, tables, settings.model_root)
    elif args.job == "silver":
        settings.require("bronze_path", "silver_path")
        silver_job(spark, settings.bronze_path, settings.silver_path, fmt, settings.bronze_earlier)
    elif args.job == "gold":
        settings.require("silver_path", "scores_path", "gold_root")
        silver = load_table(spark, settings.silver_path, fmt)
        scores = load_table(spark, settings.scores_path, fmt)
        build_gold(spark, silver, scores, settings.gold_root, settings.model_version, fmt).show()
    elif args.job == "refresh":
        settings.require("bronze_path", "silver_path", "model_root", "gold_root")
        try:
            Refresh(spark, settings).run().show(truncate=False)
        except TaskFailed:
            log.exception("the refresh stopped")
            return 1
    elif args.job == "train":
        settings.require("silver_path", "model_root")
        silver = load_table(spark, settings.silver_path, fmt)
        train_fraud_model(spark, silver, settings.model_root).show(truncate=False)
    elif args.job == "score":
        settings.require("silver_path", "model_root")
        silver = load_table(spark, settings.silver_path, fmt)
        batch_score(spark, silver, settings.model_root, settings.predictions_path or f"{settings.model_root}/predictions", args.version)
    return 0


if __name__ == "__main__":
    sys.exit(main())
