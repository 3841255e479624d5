from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tallybeam.storage.lookup import LookupStore
from tests.comparison import assert_same_rows
from tests.frames import create_df, scan_metric, collect_sorted_tuples
from tests.untouched import unreadable

KEYS = ("job", "invoice")
ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def postings(spark):
    """Return skewed postings: one job has a third of the rows. Invoice numbers are uncorrelated with job order."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 <> 1 THEN concat('J', id div 20) END AS job",
        "CASE WHEN id % 7 <> 0 THEN md5(string(id div 4)) END AS invoice",
    )


@pytest.fixture(scope="module")
def store(spark, postings, tmp_path_factory):
    lookup_store = LookupStore(spark, str(tmp_path_factory.mktemp("store")), KEYS)
    lookup_store.build(postings, row_group_bytes=32 << 10)
    return lookup_store


@pytest.fixture(scope="module")
def invoice(postings):
    return postings.where("id = 5001").first().invoice


def test_lookups_match_equivalent_filters(spark, store, postings, invoice):
    assert_same_rows(store.rows.read(), postings)
    requests = [
        ("job", "J250"),
        ("job", "hot"),
        ("job", "j250"),
        ("invoice", invoice),
        ("invoice", "J250"),
    ]
    expected = []
    for key, value in requests:
        rows = collect_sorted_tuples(postings.where(F.col(key) == value))
        assert collect_sorted_tuples(store.find(key, value)) == rows
        expected += [(key, value, row_id) for row_id, *_ in rows]
    requests_df = create_df(
        spark,
        "kind string, key_value string",
        [*requests * 2, ("job", None), ("batch", "hot")],
    )
    assert collect_sorted_tuples(
        store.answer(requests_df), "kind", "key_value", "id"
    ) == sorted(expected)


def test_lookup_reads_one_index_bucket_and_one_data_bucket(store):
    index_entry = store.index.read_partitioned().where("key_value = 'J250'").first()
    required_dirs = {
        store.index.folders()[index_entry.part],
        store.rows.folders()[str(index_entry.bucket)],
    }
    other_files = [
        file
        for file in Path(store.location).rglob("*.parquet")
        if str(file.parent) not in required_dirs
    ]
    with unreadable(*other_files):
        assert store.find("job", "J250").count() == 13
    assert 0 < scan_metric(store.find("job", "J250"), "numOutputRows") < ROW_COUNT / 50
    assert store.find("job", "unknown").inputFiles() == []


def test_bloom_filters_skip_row_groups_not_pruned_by_min_max_stats(store, invoice):
    result_df = store.find("invoice", invoice)
    files = [uri.removeprefix("file://") for uri in result_df.inputFiles()]
    candidate_row_count, all_have_filters = duckdb.execute(
        """SELECT sum(row_group_num_rows), bool_and(bloom_filter_offset IS NOT NULL) FROM parquet_metadata(?)
        WHERE path_in_schema = 'invoice' AND ? BETWEEN stats_min_value AND stats_max_value""",
        [files, invoice],
    ).fetchone()
    assert (
        all_have_filters
        and 0 < scan_metric(result_df, "numOutputRows") < candidate_row_count / 5
    )


def test_interrupted_build_leaves_store_unchanged(spark, tmp_path, stopping):
    store = LookupStore(spark, str(tmp_path), KEYS)
    with pytest.raises(FileNotFoundError):
        store.find("job", "J")
    with pytest.raises(ValueError, match="batch"):
        store.find("batch", "1")

    first_df, second_df = (
        create_df(spark, "job string, invoice string", [(job, "7")])
        for job in ("J", "K")
    )
    store.build(first_df, built_from="first")
    with stopping("index", version=2, committed=False):
        store.build(second_df, built_from="second")
    assert collect_sorted_tuples(store.find("invoice", "7")) == [
        ("J", "7")
    ] and not store.is_built_from("second")
    store.build(second_df, built_from="second")
    assert collect_sorted_tuples(store.find("invoice", "7")) == [
        ("K", "7")
    ] and store.is_built_from("second")
