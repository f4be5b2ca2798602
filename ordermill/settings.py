"""A deployment's addresses and credentials, read from a TOML file like `settings.example.toml`."""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.changelog import Changelog, jdbc_changelog, parquet_changelog
from ordermill.jobs.customers import CustomerTable
from ordermill.schemas import (
    LINE_SCHEMA,
    SUBMISSION_SCHEMA,
    TIMESTAMPED_LINE_SCHEMA,
    VOTE_SCHEMA,
)
from ordermill.sinks.order_store import (
    CassandraOrderStore,
    OrderStore,
    ParquetOrderStore,
)
from ordermill.sources.files import read_customers, stream_text
from ordermill.sources.folders import stream_parquet
from ordermill.sources.topics import FolderTopic, KafkaTopic, Topic
from ordermill.streaming.consumer import OrderConsumer
from ordermill.streaming.runner import Schedule

FEED_SCHEMAS = {
    "submissions": SUBMISSION_SCHEMA,
    "votes": VOTE_SCHEMA,
    "access_logs": LINE_SCHEMA,
    "app_logs": TIMESTAMPED_LINE_SCHEMA,
}


class SettingsError(ValueError):
    """Raised when a setting is missing or has an unsupported value."""


@dataclass(frozen=True, repr=False)
class Settings:
    """Builds a deployment's sources and sinks. A job needs only the sections that it uses."""

    values: Mapping[str, Any]

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load a settings file. Values can reference environment variables as `${NAME}`."""
        return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def optional(self, section: str) -> dict[str, Any]:
        """Return a section, or an empty dict if it is missing."""
        return _expand_env_vars(self.values.get(section, {}))

    def required(self, section: str) -> dict[str, Any]:
        """Return a section, or raise `SettingsError` if it is missing."""
        return self._get(section)

    def output(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self._get('output_folder').rstrip('/')}/{name}"

    def schedule(self, catch_up: bool) -> Schedule:
        """Return the checkpoint and trigger settings for streaming jobs."""
        return Schedule(**self._get("schedule"), catch_up=catch_up)

    def topic(self, name: str = "orders") -> Topic:
        """Build the configured topic for orders, posts or votes."""
        return self._build(f"topics.{name}", kafka=KafkaTopic, folder=FolderTopic)

    def feed(self, spark: SparkSession, name: str) -> DataFrame:
        """Stream files from a feed's directory. Supports Parquet, plus plain text for logs."""
        options = self._get(f"feeds.{name}")
        if options.pop("file_format", "parquet") == "text":
            return stream_text(spark, **options).selectExpr(
                "*", "bigint(NULL) AS line_no"
            )
        return stream_parquet(spark, schema=FEED_SCHEMAS[name], **options)

    def customers(self, spark: SparkSession) -> DataFrame:
        """Read customer records from files or from a refreshed customer table."""
        return self._build(
            "customers",
            files=partial(read_customers, spark),
            table=lambda path: CustomerTable(spark, path).records(),
        )

    def store(self, spark: SparkSession) -> OrderStore:
        """Build the configured order store."""
        return self._build(
            "store",
            folder=partial(ParquetOrderStore, spark),
            cassandra=partial(CassandraOrderStore, spark),
        )

    def changelog(self, spark: SparkSession) -> Changelog:
        """Build the configured sales changelog."""
        return self._build(
            "changelog",
            folder=partial(parquet_changelog, spark),
            jdbc=partial(jdbc_changelog, spark),
        )

    def consumer(self, spark: SparkSession, catch_up: bool = False) -> OrderConsumer:
        """Build the order consumer from the configured sources and sinks."""
        return OrderConsumer(
            self.topic(),
            self.customers(spark),
            self.store(spark),
            self.output("keyless_messages"),
            self.changelog(spark),
            self.schedule(catch_up),
            **self.optional("consumer"),
        )

    def _get(self, dotted_key: str) -> Any:
        value = self.values
        for key in dotted_key.split("."):
            if key not in value:
                raise SettingsError(f"the settings lack {dotted_key}")
            value = value[key]
        return _expand_env_vars(value)

    def _build(self, section: str, **factories: Callable[..., Any]) -> Any:
        options = self._get(section)
        kind = options.pop("kind", None)
        if kind not in factories:
            raise SettingsError(
                f"{section}.kind must be one of: {', '.join(factories)}"
            )
        return factories[kind](**options)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise SettingsError(f"the environment variable {mention[1]} is not set")
    return os.environ[mention[1]]
