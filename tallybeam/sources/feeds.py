"""Parse documents from the field-operations system, which delivers every version of every entity.

The current version of an entity is the one with the latest ``modified``. Ties and duplicate
deliveries are all retained; versions with a null timestamp are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.operators.documents import Fields, extract_json_fields, flatten, items
from tallybeam.operators.versions import get_latest_versions


def get_feed_versions(ops_feed: DataFrame, feed: str, id_col: str) -> DataFrame:
    """Return all delivered versions in a feed, with the entity ID aliased to ``id_col``."""
    return ops_feed.where(F.col("feed") == feed).select(
        F.col("entity_id").alias(id_col), "modified", "payload"
    )


def parse_latest_documents(
    ops_feed: DataFrame, feed: str, id_col: str, fields: Fields
) -> DataFrame:
    """Extract ``fields`` from each entity's latest version. Older versions are never parsed.

    Each task drops locally superseded versions before the shuffle. The result is partitioned by
    ``id_col``, so a join on that key reuses the partitioning.
    """
    latest_versions = get_latest_versions(
        get_feed_versions(ops_feed, feed, id_col), [id_col], "modified"
    )
    return extract_json_fields(latest_versions.drop("modified"), "payload", fields)


def explode_latest_items(
    ops_feed: DataFrame,
    feed: str,
    id_col: str,
    path: str,
    fields: Fields,
    position: str | None = None,
) -> DataFrame:
    """Explode the array at ``path``, using each entity's latest version in which it is non-empty."""
    parsed = extract_json_fields(
        get_feed_versions(ops_feed, feed, id_col),
        "payload",
        {"_items": items(path, fields)},
    )
    return flatten(
        get_latest_non_empty(parsed, id_col, "_items"), "_items", fields, position
    )


def get_latest_non_empty(parsed: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """Return each entity's latest parsed versions among those where ``array_col`` is non-empty.

    The source sometimes omits a document's arrays, so an empty array does not overwrite
    the previous one.
    """
    return get_latest_versions(
        parsed.where(F.array_size(array_col) > 0), [id_col], "modified"
    ).drop("modified")
