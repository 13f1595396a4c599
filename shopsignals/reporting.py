"""Run metrics reporting and the error raised for invalid job input."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Report = dict[str, Any]

logger = logging.getLogger("shopsignals")


class JobError(ValueError):
    """Raised when a job rejects its input. No output is published."""


class ResultWithReport(NamedTuple):
    """A result DataFrame and the metrics of the run that produced it."""

    rows: DataFrame
    report: Report


def report(run: str, **metrics: Any) -> Report:
    """Log the metrics as one line of JSON and return them."""
    logger.info("%s %s", run, json.dumps(metrics, default=str))
    return metrics


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[Report], schema: str
) -> DataFrame:
    """Convert a few reports to a DataFrame, avoiding ``createDataFrame``'s Python workers."""
    json_col = lit(json.dumps(reports, default=str))
    records = from_json(
        json_col, ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))
