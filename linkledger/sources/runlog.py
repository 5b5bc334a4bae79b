"""The jobs' own log records: each run's start, and its end or failure, in the columns that monitoring reads."""

from __future__ import annotations

import datetime as dt
import json
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkledger import schemas
from linkledger.sources.state import missing_path

STARTED, FINISHED, FAILED = "run started", "run finished", "run failed"

#: The kind of resource that each job runs on.
RESOURCES = {"link-collector": "cloud_run_job", "cost-updater": "cloud_run_job", "alert-handler": "cloud_run_revision"}


class RunLog:
    """Appends log records to a folder under the shared root; ``records`` reads them back."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @contextmanager
    def run(self, batch_name: str, **facts) -> Iterator[dict]:
        """Log one run of a job.  What the block adds to the dict it gets is logged with the end of the run.

        An error is logged with its type and text and then raised again.
        """
        run_id = str(uuid.uuid4())
        facts = {"run_id": run_id, **facts}
        self._write(batch_name, run_id, "INFO", STARTED, facts)
        found: dict = {}
        try:
            yield found
        except Exception as error:
            trouble = {"error_type": type(error).__name__, "error_detail": str(error), "traceback": traceback.format_exc()}
            self._write(batch_name, run_id, "ERROR", FAILED, facts | trouble)
            raise
        self._write(batch_name, run_id, "INFO", FINISHED, facts | found)

    def _write(self, batch_name: str, run_id: str, severity: str, message: str, payload: dict) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        record = (str(uuid.uuid4()), now, now, RESOURCES[batch_name], batch_name, severity, message, batch_name, run_id, json.dumps(payload))
        self.spark.createDataFrame([record], schemas.RUN_LOGS).coalesce(1).write.mode("append").parquet(self.path)

    def records(self) -> DataFrame:
        """Every record so far; none before the first run."""
        try:
            return self.spark.read.schema(schemas.RUN_LOGS).parquet(self.path)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], schemas.RUN_LOGS)
