"""Read a job's input files and report records that do not conform to the declared schema."""

import logging

from pyspark.sql import Observation
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.types import StructType

from tablewright.frames import get_observed_metrics
from tablewright.sinks.output import OutputFolder
from tablewright.sources.files import MALFORMED, read_file

logger = logging.getLogger(__name__)


class ValidatedInput:
    """Exposes the records from ``read_file`` as ``rows``, excluding malformed ones. Options are passed through."""

    def __init__(
        self,
        output: OutputFolder,
        path: str,
        schema: StructType | str,
        file_format: str,
        **options
    ):
        self._output = output
        self._path = path
        self._seen = Observation()
        self._marked = read_file(
            output.spark,
            path,
            schema,
            file_format,
            problem_column="_problem",
            **options
        )
        observed_df = self._marked.observe(
            self._seen, count("_problem").alias("problems")
        )
        self.rows = observed_df.filter(~col("_problem").eqNullSafe(MALFORMED)).drop(
            "_problem"
        )

    def report(self, name: str) -> None:
        """Save the record count for each problem. The files are rescanned unless observed metrics show no problems."""
        has_problem = lit(
            get_observed_metrics(self._seen) != {"problems": 0}
        ) & isnotnull("_problem")
        counts = (
            self._marked.filter(has_problem)
            .groupBy("_problem")
            .count()
            .toDF("problem", "records")
        )
        for problem, record_count in self._output.save_report(counts, name).collect():
            logger.warning(
                "%s has %d records with the problem: %s",
                self._path,
                record_count,
                problem,
            )
