"""Collect row counts from a lazy plan without recomputing it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    collect_list,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tablewright.frames import get_observed_metrics, write_observed


class CountedFrame:
    """Wraps a DataFrame whose row count is either supplied or observed by the first job that fully scans it."""

    def __init__(self, df: DataFrame, rows: int | None = None):
        self.frame = self._unobserved = df
        self._rows = rows
        self._observation = None
        if rows is None:
            self._observation = Observation()
            # The low 33 bits of this ID are the row index within a partition, so each task emits its partition ID once.
            partition_id = when(
                monotonically_increasing_id() % 2**33 == 0, spark_partition_id()
            )
            metrics = count("*").alias("rows"), collect_list("_task").alias("tasks")
            self.frame = (
                df.withColumn("_task", partition_id)
                .observe(self._observation, *metrics)
                .drop("_task")
            )

    def rows(self, may_recount: bool) -> int | None:
        """Return the row count. Without a reliable one, run a count job if ``may_recount``, else return None."""
        if self._rows is None:
            self._rows = self._observed_rows()
        if self._rows is None and may_recount:
            self._rows = self._unobserved.count()
        return self._rows

    def evaluate(self) -> None:
        """Evaluate every column of every row to raise any data errors, unless a job has already done so."""
        if self.rows(may_recount=False) is None:
            self._rows = write_observed(
                self._unobserved, lambda df: df.write.save(None, "noop", "append")
            )["rows"]

    def distrust(self) -> None:
        """Discard any unread observation, since a failed job may have processed only some of the rows."""
        self._observation = None

    def _observed_rows(self) -> int | None:
        metrics = self._observation and get_observed_metrics(self._observation)
        # A task rerun after executor loss is counted twice, so reject counts with duplicate partition IDs.
        return (
            metrics["rows"]
            if metrics and len(metrics["tasks"]) == len(set(metrics["tasks"]))
            else None
        )
