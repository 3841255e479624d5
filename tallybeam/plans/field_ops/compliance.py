"""Job compliance tasks required by insurers and programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybeam.operators.documents import day, identifier, person, text
from tallybeam.sources.feeds import parse_latest_documents
from tallybeam.sources.tables import read_source

TASK_FIELDS = {
    "job_id": identifier("job_id"),
    "action_title": text("action_title"),
    "assignee": person("assignee"),
    "due_date": day("due_date"),
    "completed_date": day("completed_date"),
    "exception_reason": text("exception_reason"),
    "note": text("note"),
}


def compliance_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state and assignee of each compliance task, including completed tasks."""
    return parse_latest_documents(
        read_source(spark, source_dir, "ops_feed"),
        "compliance_task",
        "task_id",
        TASK_FIELDS,
    )
