import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallybeam.operators import json_paths
from tallybeam.operators.json_paths import flatten_json
from tests.frames import create_df, collect_sorted_tuples
from tests.json_walk import extract_json_path_types

# Deliberately unusual or malformed JSON documents.
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "{",
    '{"a":1}}',
    '{"a":1} 2',
    "1,2",
    "{'a':1}",
    '{"a":NaN}',
    "[1,]",
    '1],"x":[2',
    "null",
    ' "text" ',
    "7",
    "1e999",
    "true",
    "{}",
    "[]",
    "[[],[[null]]]",
    '{"":{"":0}}',
    '{"a":1,"a":{"b":[1],"b":"x"}}',
    '{"a.b":1,"a":{"b":2},"A":3}',
    r'{"é\"\n":12345678901234567890123}',
]


def random_json_value(rng, depth):
    kind = rng.choice(["object", "object", "array", "scalar"]) if depth else "scalar"
    if kind == "scalar":
        return rng.choice([None, True, 1, -2.5, "1", "", "null", "{}"])
    members = [random_json_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        members
        if kind == "array"
        else dict(zip(rng.sample(["a", "b", "B", "[]", "é"], 3), members))
    )


def test_paths_and_types_match_reference_traversal_at_any_depth(spark):
    rng = Random(0)
    nested_docs = [
        '{"k":[' * depth + inner + "]}" * depth
        for depth in (4, 9)
        for inner in ("", "1", "{}", '{"a":1,"a":""}')
    ]
    docs = [
        *EDGE_CASE_JSON,
        *nested_docs,
        *(json.dumps(random_json_value(rng, 11)) for _ in range(60)),
    ]
    df = create_df(spark, "id int, text string", enumerate(docs))
    expected = [
        (doc_id, *path_type)
        for doc_id, doc in enumerate(docs)
        for path_type in extract_json_path_types(doc)
    ]
    assert Counter(
        collect_sorted_tuples(flatten_json(df, "text", shape_only=True))
    ) == Counter(expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_mark_first_flags_one_row_per_document_path_and_type(spark):
    rng = Random(1)
    # Keys with dots and brackets let values at different depths share a path.
    nested_doc = '{"' + ".".join("k" * 30) + '":1,"k":' + '{"k":' * 29 + "2" + "}" * 30
    docs = [
        *EDGE_CASE_JSON,
        nested_doc,
        '{"a[]":1,"a":[2,"3",4]}',
        *(json.dumps(random_json_value(rng, 7)) for _ in range(40)),
    ]
    df = create_df(spark, "id int, text string", enumerate(docs))
    actual = collect_sorted_tuples(
        flatten_json(df, "text", shape_only=True, mark_first=True)
    )
    expected = [
        (doc_id, *path_type)
        for doc_id, doc in enumerate(docs)
        for path_type in extract_json_path_types(doc)
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert [row[:3] for row in actual if row[3]] == sorted(set(expected))


def test_brackets_and_quotes_inside_strings_do_not_affect_nesting_depth(spark):
    strings = ["]]}}", '"]}', "\\", '\\"]}\\', "[{", '"]' * 50_000]
    docs = [json.dumps([text, {"]}": [text, [{"deep": 1}]]}]) for text in strings] + [
        json.dumps(["]"] * 50_000)
    ]
    flattened_df = flatten_json(
        create_df(spark, "id int, text string", enumerate(docs)),
        "text",
        shape_only=True,
    )
    expected = [
        (doc_id, *path_type)
        for doc_id, doc in enumerate(docs)
        for path_type in extract_json_path_types(doc)
    ]
    assert Counter(collect_sorted_tuples(flattened_df)) == Counter(expected)


def test_preserves_numeric_precision_and_array_indices(spark):
    doc = '{"list":["a\\"b",{"x":9007199254740993.01}],"no":null,"yes":true}'
    assert collect_sorted_tuples(
        flatten_json(create_df(spark, "text string", [(doc,)]), "text")
    ) == [
        ("$", "object", None),
        ("$.list", "array", None),
        ("$.list[0]", "string", 'a"b'),
        ("$.list[1]", "object", None),
        ("$.list[1].x", "number", "9007199254740993.01"),
        ("$.no", "null", None),
        ("$.yes", "boolean", "true"),
    ]


def test_large_array_is_not_copied_per_element(spark):
    df = create_df(spark, "text string", [(json.dumps([{"a": "x" * 10}] * 200_000),)])
    path_counts_df = flatten_json(df, "text", shape_only=True).groupBy("path").count()
    assert collect_sorted_tuples(path_counts_df) == [
        ("$", 1),
        ("$[]", 200_000),
        ("$[].a", 200_000),
    ]


def test_each_nesting_level_is_emitted_exactly_once(spark):
    docs = [
        "[" * depth + inner + "]" * depth
        for depth in range(12)
        for inner in ("", "1,1", "{}", '{"a":1,"a":[2]}')
    ]
    df = create_df(spark, "id int, text string", enumerate(docs))
    actual = collect_sorted_tuples(
        flatten_json(df, "text", shape_only=True, mark_first=True)
    )
    expected = [
        (doc_id, *path_type)
        for doc_id, doc in enumerate(docs)
        for path_type in extract_json_path_types(doc)
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert [row[:3] for row in actual if row[3]] == sorted(set(expected))


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    df = create_df(
        spark,
        "id int, text string",
        [(None, "[2,1]"), (None, "[2,1]"), (1, None), (1, "")],
    )
    array_rows = [
        ("$", "array", None, True),
        ("$[0]", "number", "2", True),
        ("$[1]", "number", "1", True),
    ]
    expected = [
        (1, "$", "invalid", None, True),
        *((None, *row) for row in array_rows),
    ] * 2
    assert Counter(
        collect_sorted_tuples(flatten_json(df, "text", mark_first=True))
    ) == Counter(expected)
    assert (
        collect_sorted_tuples(flatten_json(df.limit(0), "text", mark_first=True)) == []
    )


@pytest.mark.parametrize("mark_first", [False, True])
def test_shallow_document_is_parsed_in_a_single_pass(spark, monkeypatch, mark_first):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        json_paths,
        "_depth",
        lambda _: F.raise_error("the depth was measured").cast("int"),
    )
    docs = [*EDGE_CASE_JSON, '{"a":[{"b":[{"c":1}]}]}']
    df = create_df(spark, "text string", [(doc,) for doc in docs]).coalesce(1)
    actual = collect_sorted_tuples(
        flatten_json(df, "text", shape_only=True, mark_first=mark_first),
        "path",
        "json_type",
    )
    assert Counter(actual) == Counter(
        path_type for doc in docs for path_type in extract_json_path_types(doc)
    )
    assert "".join(plans).count("parseJson") == 1
