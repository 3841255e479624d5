import re
from collections import defaultdict
from random import Random

import pytest

from tallybeam.llm.line_dedup import deduplicate_lines
from tallybeam.llm.line_runs import LineRunStore
from tallybeam.llm.queries import deduplicated_lines
from tallybeam.storage.files import Folder
from tests.comparison import assert_same_rows
from tests.frames import executed_plan, create_df, nulls_last, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    run_reference_sql,
)


@pytest.mark.parametrize("batches", [1, 4])
def test_deduplication_boundary_conditions(spark, batches):
    shared = "é" + "x" * 39
    short = "😀" * 39
    rare = "r" * 40
    rows = [
        (None, shared, 1, 1, ""),
        (1, f"{shared}\n{short}\n{rare}\n{rare}", 4, 1, f"{short}\n{rare}\n{rare}"),
        (
            2,
            f"{short}\n\t{shared.replace('x', 'X')} \r\n\n{shared}\n{rare}",
            5,
            2,
            f"{short}\n\n{rare}",
        ),
        (3, f"{short}\n{shared}\n", 3, 1, f"{short}\n"),
        (3, f"{shared}\n{rare}", 2, 1, rare),
        (
            4,
            f"{shared}\n{shared}\n{short}\n{rare}",
            4,
            0,
            f"{shared}\n{shared}\n{short}\n{rare}",
        ),
        (
            5,
            f"{shared.upper()}\n {shared}\n{short}",
            3,
            0,
            f"{shared.upper()}\n {shared}\n{short}",
        ),
    ]
    result_df = deduplicate_lines(
        create_df(spark, "doc_id long, text string", (row[:2] for row in rows)),
        batches=batches,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == sorted(((doc_id, *expected) for doc_id, _, *expected in rows), key=nulls_last)


def test_deduplication_matches_brute_force_on_random_documents(spark):
    rng = Random(0)

    def generate_line():
        body = rng.choice("xXéÉ") * rng.choice([37, 38]) + f"{rng.randrange(40):02}"
        return (
            rng.choice(["", " ", "\v", "\xa0"]) + body + rng.choice(["", "\r", "\f "])
        )

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = [
        [generate_line() for _ in range(rng.randint(1, 12))] for _ in range(300)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in lines
                if canonical_doc_by_line.get(normalize(line), doc_id) == doc_id
            ),
        )
        for doc_id, lines in enumerate(doc_lines)
    ]
    assert (
        canonical_doc_by_line
        and collect_sorted_tuples(
            deduplicate_lines(documents(spark, map("\n".join, doc_lines))),
            "doc_id",
            "text",
        )
        == expected
    )


def test_edge_case_documents_are_unchanged(odd_documents):
    result_df = deduplicate_lines(
        odd_documents, min_length=1, min_documents=2, batches=2
    )
    expected = [
        (doc_id, text, (text or "").count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == sorted(expected, key=nulls_last)
    assert_extra_columns_preserved(result_df, "n_lines")
    assert deduplicate_lines(odd_documents.limit(0)).collect() == []


def test_run_store_compacts_by_level_and_recovers_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    def add_batch(doc_id):
        store = LineRunStore(spark, str(tmp_path), fanout=2)
        store.add(
            create_df(
                spark,
                "line_hash binary, doc_id long",
                [(b"all", doc_id), (b"%d" % (doc_id % 2), doc_id)] * 2,
            )
        )
        return [(run.level, run.batches) for run in store.runs]

    assert [add_batch(doc_id) for doc_id in (9, 8, 7)] == [
        [(0, 1)],
        [(1, 2)],
        [(1, 2), (0, 1)],
    ]
    assert collect_sorted_tuples(LineRunStore(spark, str(tmp_path)).totals()) == [
        (b"0", 1, 8),
        (b"1", 2, 9),
        (b"all", 3, 9),
    ]
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "add_text")
        add_batch(6)
    assert add_batch(6) == [(2, 4)]

    store = LineRunStore(spark, str(tmp_path))
    compacted_df = spark.read.parquet(str(tmp_path / store.runs[0].name))
    assert (
        collect_sorted_tuples(compacted_df)
        == collect_sorted_tuples(store.totals())
        == [(b"0", 2, 8), (b"1", 2, 9), (b"all", 4, 9)]
    )
    assert "Exchange" not in executed_plan(store.totals())
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_sample_corpus_matches_reference_sql_without_python_operators(
    spark, sample_dir
):
    result_df = deduplicated_lines(spark, sample_dir)
    assert_same_rows(result_df, run_reference_sql(sample_dir, "deduplicated_lines"))
    assert not re.search("Python|Pandas|Arrow|RDD", executed_plan(result_df))


def test_bucket_count_derives_from_expected_lines_and_persists_on_reopen(
    spark, tmp_path
):
    lines_df = spark.range(500).selectExpr(
        "unhex(md5(cast(id as string))) as line_hash", "id as doc_id"
    )
    LineRunStore(spark, str(tmp_path), expected_lines=25_000_000).add(lines_df)
    reopened_store = LineRunStore(spark, str(tmp_path))
    reopened_store.add(lines_df.selectExpr("line_hash", "doc_id - 500 as doc_id"))
    assert [
        len(list((tmp_path / run.name).glob("*.parquet")))
        for run in reopened_store.runs
    ] == [7, 7]
    assert (
        reopened_store.totals().where("n_documents = 2 and keeper >= 0").count() == 500
    )
