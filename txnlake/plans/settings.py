"""Job settings from the environment, with local defaults."""

from __future__ import annotations

import os
from dataclasses import dataclass

from txnlake.schema import DEFAULT_MODEL_VERSION, DEFAULT_TOPIC
from txnlake.sources.topic import Topic


def _env(name: str, default: str | None = None) -> str | None:
    value = os.environ.get(name)
    return value if value not in (None, "") else default


@dataclass(frozen=True)
class Settings:
    servers: str | None
    topic: str
    topic_location: str | None
    csv_path: str | None
    csv_line_no: str | None
    bronze_path: str | None
    bronze_checkpoint: str | None
    bronze_earlier: str | None
    silver_path: str | None
    gold_root: str | None
    scores_path: str | None
    model_root: str | None
    model_version: str
    live_root: str | None
    predictions_path: str | None
    table_format: str

    @classmethod
    def from_env(cls) -> "Settings":
        return cls(
            servers=_env("KAFKA_BOOTSTRAP_SERVERS"),
            topic=_env("KAFKA_TOPIC", DEFAULT_TOPIC),
            topic_location=_env("TOPIC_LOCATION"),
            csv_path=_env("PRODUCER_CSV_PATH"),
            csv_line_no=_env("PRODUCER_CSV_LINE_NO"),
            bronze_path=_env("BRONZE_OUTPUT_PATH"),
            bronze_checkpoint=_env("BRONZE_CHECKPOINT_PATH"),
            bronze_earlier=_env("BRONZE_EARLIER_PATH"),
            silver_path=_env("SILVER_OUTPUT_PATH"),
            gold_root=_env("GOLD_OUTPUT_PATH"),
            scores_path=_env("SCORE_RECORDS_PATH"),
            model_root=_env("MODEL_REGISTRY_PATH"),
            model_version=_env("MODEL_VERSION", DEFAULT_MODEL_VERSION),
            predictions_path=_env("PREDICTIONS_OUTPUT_PATH"),
            live_root=_env("LIVE_SCORES_PATH"),
            table_format=_env("TABLE_FORMAT", "parquet"),
        )

    def topic_handle(self) -> Topic:
        return Topic(self.topic, self.servers, self.topic_location)

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n) in (None, "")]
        if missing:
            raise SystemExit(f"missing settings: {', '.join(missing)}")
