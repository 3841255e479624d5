from pyspark.sql import functions as F

from tallybeam.llm.stored_order import add_storage_row_number
from tallybeam.storage.scratch import materialize
from tests.frames import executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, assert_extra_columns_preserved


def test_recovers_storage_order_when_larger_files_are_read_first(spark):
    increasing_length_text = F.repeat(F.md5(F.hex("id")), F.col("id").cast("int"))
    stored_df = materialize(
        spark.range(400, numPartitions=4).withColumn("text", increasing_length_text)
    )
    assert [row.id for row in stored_df.select("id").collect()] != list(range(400))
    numbered_df = add_storage_row_number(stored_df, "position")
    assert "Exchange hashpartitioning" not in executed_plan(numbered_df)
    assert sorted(map(tuple, numbered_df.select("id", "position").collect())) == [
        (i, i) for i in range(400)
    ]


def test_preserves_order_and_columns_of_unmaterialized_input(odd_documents):
    numbered_df = add_storage_row_number(odd_documents, "place")
    rows = numbered_df.select("place", "doc_id", "text").orderBy("place").collect()
    assert list(map(tuple, rows)) == [(i, *row) for i, row in enumerate(EDGE_CASE_ROWS)]
    assert_extra_columns_preserved(numbered_df, "place")
    assert add_storage_row_number(odd_documents.limit(0), "place").collect() == []
