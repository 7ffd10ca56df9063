"""Ingest application files into a typed table and quarantine invalid lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.runtime import materialize
from riskloom.sources import csv_lines
from riskloom.sources.schemas import INCOMING_APPLICATION_SCHEMA, ExtractSchema
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion result. `lines` holds the line counts by outcome, which sum to the total number of input lines."""

    accepted: Table
    quarantine: Table
    lines: dict[str, int]


def ingest_applications(
    lines: DataFrame,
    output_dir: str,
    schema: ExtractSchema = INCOMING_APPLICATION_SCHEMA,
) -> IngestReport:
    """Parse the raw lines once and overwrite the `applications` and `quarantine` tables in `output_dir`."""
    spark = lines.sparkSession
    outcome = F.col("outcome")
    observation = Observation()
    outcome_counts = [
        F.count_if(outcome == name).alias(name) for name in csv_lines.OUTCOMES
    ]
    parsed = materialize(
        csv_lines.parse_lines(lines, schema).observe(observation, *outcome_counts)
    )

    report = IngestReport(
        Table(spark, output_dir, "applications"),
        Table(spark, output_dir, "quarantine"),
        observation.get,
    )
    report.quarantine.write(
        parsed.filter(outcome == csv_lines.REJECTED).select(
            "file_name", "line_text", "reason"
        )
    )
    report.accepted.write(
        parsed.filter(outcome == csv_lines.ACCEPTED).select("file_name", *schema.types)
    )
    log.info("ingest: lines by outcome %s", report.lines)
    return report
