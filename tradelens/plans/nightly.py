"""Nightly pipeline: load new trades, rebuild and test the warehouse, then run the analyses and churn models.

The pipeline is a single Spark application that any scheduler can launch. Every stage is safe to rerun, so crash
recovery only needs to know which stages completed. Empty marker files under the target record this.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.operators.activity import trader_totals_with_dates, trading_days
from tradelens.operators.joins import union_all
from tradelens.plans import loads, warehouse
from tradelens.plans.churn import run_churn_models
from tradelens.plans.reports import run_analyst_digest
from tradelens.sources import filesystem
from tradelens.sources.base import Source
from tradelens.sources.parquet import OverlaySource
from tradelens.sources.schema import FACT_TRADE
from tradelens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Stages and their steps, in execution order. A stage is complete only when all of its steps have finished.
STAGES = {
    "load": ("load",),
    "build": ("detail", "marts"),
    "test": ("test",),
    "analysis": ("analysis",),
    "churn": ("churn",),
}
STEPS = tuple(step for steps in STAGES.values() for step in steps)

_ENDED = "ended"


class NightlyRun:
    """A pipeline run for one reporting date that reads from `source` and writes under `target`."""

    def __init__(
        self,
        source: Source,
        target: str,
        as_of: date,
        experiment: str,
        database: str = "exchange",
        retry_delay_seconds: float = 0,
        detail_by_date: bool = False,
    ):
        self.spark = source.spark
        self.source = source
        self.target = target
        self.as_of = as_of
        self.experiment = experiment
        self.retry_delay_seconds = retry_delay_seconds
        self.store = f"{target}/store"
        self.warehouse = warehouse.Warehouse(
            self.spark, f"{target}/warehouse", database, detail_by_date
        )
        self._totals: DataFrame | None = None

    def run(self, stop_after: str = STEPS[-1]) -> list[str]:
        """Resume this date's unfinished run or start a new one, executing steps up to and including `stop_after`.

        Returns the stages completed by this call. Raises `GateClosed` if a data test fails, which leaves the
        warehouse published, skips downstream stages and ends the run, so that the next call rebuilds.
        """
        self._totals = None
        journal_path = self._open_journal()
        try:
            completed = self._run_stages(
                journal_path, STEPS[: STEPS.index(stop_after) + 1]
            )
        except warehouse.GateClosed:
            filesystem.touch(self.spark, f"{journal_path}/{_ENDED}")
            raise
        if stop_after == STEPS[-1]:
            filesystem.touch(self.spark, f"{journal_path}/{_ENDED}")
        return completed

    def output_counts(self) -> DataFrame:
        """Return the row count of each main output of a completed run, read from storage."""
        analyses = (
            "daily_active_traders",
            "fee_by_symbol",
            "retention_curve",
            "ab_test",
        )
        read_parquet = self.spark.read.schema(StructType()).parquet
        outputs = [
            ("load", "fact_trade", read_parquet(loads.trades_path(self.store))),
            (
                "load",
                "trade_quarantine",
                read_parquet(loads.quarantine_path(self.store, FACT_TRADE)),
            ),
            *[
                ("build", model, self.warehouse.read(model))
                for model in warehouse.TABLES
            ],
            ("test", "quality_report", read_parquet(f"{self.target}/quality_report")),
            *[
                ("analysis", name, read_parquet(f"{self.target}/analysis/{name}"))
                for name in analyses
            ],
            (
                "churn",
                "churn_scores",
                read_parquet(f"{self.target}/churn/churn_scores"),
            ),
        ]
        return union_all(
            df.agg(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("output"),
                F.count("*").alias("row_count"),
            )
            for stage, name, df in outputs
        )

    def _open_journal(self) -> str:
        """Return the marker directory for this date's first run that has not ended."""
        runs_path = f"{self.target}/runs/{self.as_of}"
        ended_run_ids = filesystem.list_folders_with_marker(
            self.spark, runs_path, _ENDED
        )
        return f"{runs_path}/{max(map(int, ended_run_ids), default=0) + 1}"

    def _run_stages(
        self, journal_path: str, requested_steps: Sequence[str]
    ) -> list[str]:
        previously_completed = filesystem.list_names(self.spark, journal_path)
        completed = []
        for stage, steps in STAGES.items():
            if stage in previously_completed:
                log.info("stage %s of %s has already finished", stage, self.as_of)
                continue
            self._with_one_retry(
                stage, [step for step in steps if step in requested_steps]
            )
            if steps[-1] not in requested_steps:
                break
            filesystem.touch(self.spark, f"{journal_path}/{stage}")
            completed.append(stage)
        return completed

    def _with_one_retry(self, stage: str, steps: list[str]) -> None:
        try:
            self._perform(steps)
        except warehouse.GateClosed:
            raise
        except Exception:
            log.warning(
                "stage %s failed and will be tried once more", stage, exc_info=True
            )
            time.sleep(self.retry_delay_seconds)
            self._perform(steps)

    def _perform(self, steps: list[str]) -> None:
        step_handlers: Mapping[str, Callable[[], object]] = {
            "load": lambda: loads.load_trade_feed(
                self.source.trade_feed, self.source.trades, self.store
            ),
            "detail": self._build_detail,
            "marts": lambda: warehouse.build_marts(self.warehouse, self.as_of),
            "test": self._test,
            "analysis": self._analyze,
            "churn": self._model_churn,
        }
        for step in steps:
            log.info("running step %s of %s", step, self.as_of)
            step_handlers[step]()

    def _loaded_source(self) -> Source:
        """Return the source with its trades replaced by the loaded trade table."""
        return OverlaySource(self.source, FACT_TRADE, loads.trades_path(self.store))

    def _loaded_totals(self) -> DataFrame:
        """Return per-trader totals of the loaded trades, cached per `run` call for the analysis and churn stages."""
        if self._totals is None:
            self._totals = materialize(
                trader_totals_with_dates(self._loaded_source().trades)
            )
        return self._totals

    def _build_detail(self) -> None:
        self.warehouse.stage(loads.trades_path(self.store))
        warehouse.build_detail(self.warehouse, self.source)

    def _test(self) -> None:
        warehouse.require_open_gate(
            warehouse.publish_checks(self.warehouse, self.target)
        )

    def _analyze(self) -> None:
        user_days = trading_days(self._loaded_totals())
        run_analyst_digest(
            self._loaded_source(), f"{self.target}/analysis", self.experiment, user_days
        )

    def _model_churn(self) -> None:
        run_churn_models(
            self._loaded_source(),
            f"{self.target}/churn",
            self.as_of,
            self._loaded_totals(),
        )
