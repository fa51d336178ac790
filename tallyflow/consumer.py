"""Consumer that fans out one source to multiple outputs, each a streaming job with its own checkpoint."""

import itertools
import logging
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyflow.operators.decode import decode
from tallyflow.settings import (
    SettingsError,
    parse_kwargs,
    build_section,
    check_keys,
    convert_value,
    expect_object,
)
from tallyflow.sources.streams import (
    ArchiveSource,
    JsonLinesSource,
    KafkaSource,
    ParquetFolderSource,
    Source,
)
from tallyflow.streaming import (
    accounts,
    activity,
    alerts,
    changes,
    fraud,
    landing,
    repeats,
    rollups,
    summaries,
)
from tallyflow.streaming.job import StreamJob
from tallyflow.streaming.sequencer import Sequencer

logger = logging.getLogger(__name__)

SOURCES: dict[str, type[Source]] = {
    "kafka": KafkaSource,
    "json_lines": JsonLinesSource,
    "parquet_folder": ParquetFolderSource,
    "archive": ArchiveSource,
}

OUTPUTS: dict[str, type[StreamJob]] = {
    "table": summaries.TransactionTable,
    "basket_table": summaries.BasketTable,
    "last_message_table": summaries.LastMessageTable,
    "json": summaries.SummaryRecords,
    "csv": summaries.SummaryCsv,
    "message_totals": summaries.MessageTotals,
    "quarantine": landing.Quarantine,
    "archive": landing.TopicArchive,
    "decoded_messages": landing.DecodedMessages,
    "priced_items": landing.PricedItems,
    "category_totals": rollups.CategoryTotals,
    "daily_windows": rollups.AccountDailyWindows,
    "untimely_transactions": rollups.OutOfWindowTransactions,
    "traffic_windows": rollups.TrafficWindows,
    "merchant_leaderboard": rollups.MerchantLeaderboard,
    "monthly_totals": changes.MonthlyTotalsFromChanges,
    "account_summaries": accounts.AccountSummaries,
    "running_totals": accounts.RunningTotals,
    "latest_balances": accounts.LatestBalances,
    "sessions": activity.AccountSessions,
    "dormant_accounts": activity.DormantAccounts,
    "repeat_filter": repeats.DuplicateFilter,
    "velocity_alerts": alerts.VelocityAlerts,
    "deposit_outflow_pairs": alerts.DepositOutflowPairs,
    "new_location_alerts": alerts.NewLocationAlerts,
    "anomaly_scores": alerts.AnomalyScores,
    "fraud_rates": fraud.MerchantFraudRates,
}
# Name of the sequencer's job, also used as the output name for reading the late rows it diverts.
LATE_ROWS = "late_rows"

_INJECTED_PARAMS = ("spark", "checkpoint", "records")
_POLL_SECONDS = 1


class OutputFailed(RuntimeError):
    """Raised when a consumer output fails. The original error is chained as the cause."""

    def __init__(self, output: str):
        super().__init__(f"The output {output!r} failed.")
        self.output = output


@dataclass(frozen=True)
class ConsumerSettings:
    """The source, the checkpoint directory, and each output's arguments keyed by its name in ``OUTPUTS``."""

    source: Source
    checkpoint_dir: str
    outputs: Mapping[str, Mapping[str, Any]]

    def __post_init__(self):
        check_keys(self.outputs, "outputs", allowed=OUTPUTS)
        if not self.outputs:
            raise SettingsError("outputs: name at least one")
        for name in self.outputs:
            expected_type = OUTPUTS[name].reads
            actual_type = self.source.records
            if not OUTPUTS[name].takes(actual_type):
                raise SettingsError(
                    f"outputs.{name} takes {expected_type}, but the source has {actual_type}"
                )
        self._check_folders_apart()

    @classmethod
    def parse(cls, config: Mapping[str, Any]) -> "ConsumerSettings":
        """Parse and validate the contents of the settings files."""
        sections = ("source", "checkpoint_dir", "outputs")
        check_keys(config, "settings", allowed=sections, required=sections)
        source_config = dict(expect_object(config["source"], "source"))
        source_format = source_config.pop("format", None)
        if not isinstance(source_format, str) or source_format not in SOURCES:
            raise SettingsError(f"source.format must be one of {', '.join(SOURCES)}")
        check_keys(config["outputs"], "outputs", allowed=OUTPUTS)
        return cls(
            source=build_section(SOURCES[source_format], source_config, "source"),
            checkpoint_dir=convert_value(
                config["checkpoint_dir"], str, "checkpoint_dir"
            ),
            outputs={
                name: parse_kwargs(
                    OUTPUTS[name], output, f"outputs.{name}", supplied=_INJECTED_PARAMS
                )
                for name, output in config["outputs"].items()
            },
        )

    def _check_folders_apart(self) -> None:
        paths = {
            f"outputs.{name}.path": output["path"]
            for name, output in self.outputs.items()
        }
        paths["checkpoint_dir"] = self.checkpoint_dir
        if not isinstance(self.source, KafkaSource):
            paths["source.path"] = self.source.path
        for child, parent in itertools.permutations(paths, 2):
            if f"{posixpath.normpath(paths[child])}/".startswith(
                f"{posixpath.normpath(paths[parent])}/"
            ):
                raise SettingsError(f"{child} must not lie in {parent}")


class Consumer:
    """Runs the configured outputs concurrently. Use ``jobs`` to read each output's results."""

    def __init__(self, spark: SparkSession, settings: ConsumerSettings):
        self.spark = spark
        self.settings = settings
        source = settings.source
        checkpoint_dir = settings.checkpoint_dir
        self.jobs = {
            name: OUTPUTS[name](
                spark=spark,
                checkpoint=f"{checkpoint_dir}/{name}",
                records=source.records,
                **kwargs,
            )
            for name, kwargs in settings.outputs.items()
        }
        self.sequencer = None
        if not isinstance(source, ArchiveSource) and any(
            map(self._is_fed_in_order, self.jobs.values())
        ):
            self.sequencer = Sequencer(
                spark,
                f"{checkpoint_dir}/source",
                f"{checkpoint_dir}/{LATE_ROWS}",
                min(job.interval for job in self.jobs.values()),
                records=source.records,
                max_disorder=source.max_disorder,
                max_batch_rows=getattr(source, "max_batch_rows", None),
            )
        self._last_reported: dict[str, int] = {}

    def run(self, until_caught_up: bool = False) -> None:
        """Block until interrupted or, with ``until_caught_up``, until all currently available input is processed.

        If an output fails, the others are stopped and ``OutputFailed`` is raised. Running again resumes them all.
        """
        streams = {
            in_order: self._open(in_order)
            for in_order in set(map(self._is_fed_in_order, self.jobs.values()))
        }
        queries: dict[str, StreamingQuery] = {}
        try:
            if self.sequencer:
                queries[LATE_ROWS] = _start_query(
                    LATE_ROWS, self.sequencer, self._open(False), until_caught_up
                )
                if until_caught_up:
                    self._wait_for(queries)
                    self.sequencer.flush()
            for name, job in self.jobs.items():
                stream_df = streams[self._is_fed_in_order(job)]
                if job.reads != job.records:
                    stream_df = decode(stream_df)
                queries[name] = _start_query(name, job, stream_df, until_caught_up)
            self._wait_for(queries)
        finally:
            for query in queries.values():
                query.stop()

    def _is_fed_in_order(self, job: StreamJob) -> bool:
        source = self.settings.source
        if isinstance(source, ArchiveSource):
            return job.needs_order
        return (
            job.needs_order
            and not job.takes_late_rows
            and source.max_disorder is not None
        )

    def _open(self, in_order: bool) -> DataFrame:
        source = self.settings.source
        state_dir = f"{self.settings.checkpoint_dir}/source"
        if not in_order:
            return source.open(self.spark, state_dir)
        return (
            self.sequencer.passed_on.stream()
            if self.sequencer
            else source.open(self.spark, state_dir, in_order)
        )

    def _wait_for(self, queries: Mapping[str, StreamingQuery]) -> None:
        while queries:
            queries = {
                name: query
                for name, query in queries.items()
                if not self._has_ended(name, query)
            }

    def _has_ended(self, name: str, query: StreamingQuery) -> bool:
        try:
            terminated = query.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException as error:
            raise OutputFailed(name) from error
        self._report_progress(name, query)
        return terminated

    def _report_progress(self, name: str, query: StreamingQuery) -> None:
        latest = query.lastProgress
        last_reported_id = self._last_reported.get(name, -1)
        if latest is None or latest.batchId <= last_reported_id:
            return
        recent_progress = (
            [latest] if latest.batchId == last_reported_id + 1 else query.recentProgress
        )
        for progress in recent_progress:
            if progress.numInputRows and progress.batchId > last_reported_id:
                _log_batch(name, progress)
        # An idle query reports progress with the id of the next batch, which has not run yet.
        self._last_reported[name] = (
            latest.batchId if latest.numInputRows else latest.batchId - 1
        )


def _log_batch(name: str, progress: StreamingQueryProgress) -> None:
    """Log micro-batch metrics. Warn about rows dropped by the watermark, which are otherwise lost silently."""
    logger.info(
        "The output %s read %d rows in batch %d, in %.1f s, and holds %d rows of state.",
        name,
        progress.numInputRows,
        progress.batchId,
        progress.batchDuration / 1000,
        sum(operator.numRowsTotal for operator in progress.stateOperators),
    )
    if any(operator.numRowsDroppedByWatermark for operator in progress.stateOperators):
        logger.warning(
            "The output %s dropped rows that came too late in batch %d.",
            name,
            progress.batchId,
        )


def _start_query(
    name: str, job: StreamJob, stream_df: DataFrame, until_caught_up: bool
) -> StreamingQuery:
    try:
        query = job.start(stream_df, until_caught_up)
    except Exception as error:
        raise OutputFailed(name) from error
    logger.info("Started the output %s, writing to %s.", name, job.path)
    return query
