"""Weekly pipeline: land the publisher's files, then rebuild all three models from them."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from vitrine.jobs.intake import BAD_LINES, take_in
from vitrine.jobs.landing import LandingRule, refresh_landing
from vitrine.jobs.refresh import refresh_normalized, refresh_serving, refresh_star
from vitrine.operators.columns import union_labelled
from vitrine.operators.profiling import aggregate_tables
from vitrine.plans import normalized, serving, star
from vitrine.plans.artifacts import Level, number_artifacts, to_artifacts
from vitrine.scratch import scratch_scope
from vitrine.session import run_concurrently
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.files import read_lines
from vitrine.sources.json_lines import is_shard

LANDING = "landing"
MODELS = ("normalized", "star", "serving")
STAGES = (LANDING, *MODELS)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WeeklyRun:
    """A pipeline run identified by `run_id`. Restarting it resumes the incomplete stages.

    A stage is complete once its report is written under `<output>/runs/<run_id>`. Landing also
    writes the parsed and numbered artifacts there, so the files are parsed once for all models.

    Attributes:
        spark: the Spark session.
        source: the publisher's folder, or a DataFrame of `object_key` and `body`.
        landing: the landing folder. Files from earlier runs are retained and loaded too.
        output: the root folder of the warehouse.
        rule: selects which of the publisher's files to land.
        run_id: a unique identifier for each weekly run, such as the date.
        strict: whether a bad line or a rejected row fails its stage instead of being quarantined.
    """

    spark: SparkSession
    source: DataFrame | str
    landing: str
    output: str
    rule: LandingRule
    run_id: str
    strict: bool = False

    def run(self) -> DataFrame:
        """Run every incomplete stage and return all reports: `stage`, `name`, `row_count`."""
        reports = [
            self.run_stage(LANDING),
            *run_concurrently(self.spark, self.run_stage, MODELS),
        ]
        return union_labelled(dict(zip(STAGES, reports, strict=True)), "stage")

    def run_stage(self, stage: str) -> DataFrame:
        """Run one of `STAGES` unless it is already complete, and return its report."""
        stage_fn = {
            LANDING: self._land,
            "normalized": self._refresh_normalized,
            "star": self._refresh_star,
            "serving": self._refresh_serving,
        }[stage]
        if not self._progress.exists(stage):
            log.info("run %s: starting the %s stage", self.run_id, stage)
            with scratch_scope():
                counts = aggregate_tables(stage_fn(), count("*").alias("row_count"))
                self._progress.replace(
                    stage, counts.withColumnRenamed("table_name", "name")
                )
        log.info("run %s: the %s stage is finished", self.run_id, stage)
        return self._progress.read(stage)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds the models and quarantine tables."""
        return Warehouse(self.spark, self.output)

    @cached_property
    def _progress(self) -> Warehouse:
        return _progress(self.warehouse, self.run_id)

    def _artifacts(self) -> DataFrame:
        return load_landed_artifacts(self.warehouse, self.run_id)

    def _land(self) -> dict[str, DataFrame]:
        manifest = refresh_landing(self.spark, self.source, self.landing, self.rule)
        self._progress.replace("files", manifest)
        files = self._progress.read("files")
        lines = read_lines(files.filter(is_shard()), self.landing)
        records = take_in(lines, self.warehouse, strict=self.strict)
        self._progress.replace(
            "artifacts", number_artifacts(to_artifacts(records), Level)
        )
        return {
            "files": files,
            "records": records,
            "bad_lines": self.warehouse.read(BAD_LINES),
        }

    def _refresh_normalized(self) -> dict[str, DataFrame]:
        refresh_normalized(self._artifacts(), self.warehouse, strict=self.strict)
        return {
            table.name: self.warehouse.read(table.name) for table in normalized.TABLES
        }

    def _refresh_star(self) -> dict[str, DataFrame]:
        refresh_star(self._artifacts(), self.warehouse)
        return {name: self.warehouse.read(name) for name in star.TABLE_NAMES}

    def _refresh_serving(self) -> dict[str, DataFrame]:
        refresh_serving(self._artifacts(), self.warehouse)
        return {serving.ITEMS: self.warehouse.read(serving.ITEMS)}


def load_landed_artifacts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Read the parsed and numbered records written by a run's landing stage.

    Raises:
        RuntimeError: the landing stage is incomplete, so no model can be built yet.
    """
    progress = _progress(warehouse, run_id)
    if not progress.exists(LANDING):
        raise RuntimeError(f"run {run_id} must finish landing first")
    return progress.read("artifacts")


def _progress(warehouse: Warehouse, run_id: str) -> Warehouse:
    return Warehouse(warehouse.spark, f"{warehouse.root}/runs/{run_id}")
