"""Tests for JSON field extraction. All documents, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

from tallybeam.operators import documents as d
from tests.frames import evaluate, executed_plan, create_df, collect_sorted_tuples

ELEMENT_FIELDS = {"n": d.identifier("n")}


def read(spark, fields, docs):
    df = create_df(spark, "id int, doc string", enumerate(docs))
    return [
        row[1:]
        for row in collect_sorted_tuples(d.extract_json_fields(df, "doc", fields))
    ]


def test_invalid_value_does_not_affect_other_fields(spark):
    fields = {
        "key": d.identifier("key"),
        "sum": d.number("a.sum"),
        "on": d.day("a.on"),
        "ok": d.flag("ok"),
    }
    docs = [
        '{"key": 9007199254740993, "a": {"sum": 12.5, "on": "2025-01-15T23:00:00-08:00"}, "ok": false}',
        '{"key": 1.5, "a": {"sum": "n/a", "on": "2025-02-30"}, "ok": true}',
        '{"key": 2, "a": [1], "ok": "yes"}',
    ]
    assert read(spark, fields, docs) == [
        (9007199254740993, Decimal("12.50"), date(2025, 1, 15), False),
        (None, None, None, True),
        (2, None, None, None),
    ]


def test_each_field_type_parses_only_its_matching_json_type(spark):
    field_types = (
        d.text,
        d.identifier,
        d.number,
        d.flag,
        d.day,
        d.first_text,
        d.person,
    )
    all_nulls = (None,) * len(field_types)
    expected = {
        '"17"': ("17", None, None, None, None, None, None),
        '"true"': ("true", None, None, None, None, None, None),
        '""': ("", None, None, None, None, None, None),
        '"2025-01-15"': ("2025-01-15", None, None, None, date(2025, 1, 15), None, None),
        "17": (None, 17, 17, None, None, None, None),
        "-1.5": (None, None, Decimal("-1.5"), None, None, None, None),
        "2e3": (None, None, 2000, None, None, None, None),
        "true": (None, None, None, True, None, None, None),
        '["a", 1]': (None, None, None, None, None, "a", None),
        '{"FirstName": "A", "LastName": "B"}': (
            None,
            None,
            None,
            None,
            None,
            None,
            "A B",
        ),
        '{"FirstName": true, "LastName": "B"}': all_nulls,
        '[1, "a"]': all_nulls,
        "null": all_nulls,
    }
    fields = {
        field_type.__name__: field_type(field_type.__name__)
        for field_type in field_types
    }
    docs = [
        "{" + ", ".join(f'"{name}": {value}' for name in fields) + "}"
        for value in expected
    ]
    assert dict(zip(expected, read(spark, fields, docs))) == expected
    # Without the array and object fields, no document needs the second parser.
    scalar_fields = dict(list(fields.items())[:5])
    assert read(spark, scalar_fields, docs) == [
        values[:5] for values in expected.values()
    ]


def test_amounts_preserve_18_digit_precision(spark):
    amounts = ["1234567890123456.78", "9999999999999999.99", "-0.01"]
    docs = [f'{{"v": {amount}}}' for amount in (*amounts, "10000000000000000")]
    assert read(spark, {"v": d.number("v")}, docs) == [
        *((Decimal(amount),) for amount in amounts),
        (None,),
    ]


def test_malformed_document_yields_null_for_all_fields(spark):
    valid = '{"a":"x","o":{"b":"y","c":null,"t":true},"l":[{"n":1},{"n":2}]}'
    malformed = [
        *(valid[:end] for end in range(len(valid))),
        f"{valid}}}",
        f"{valid} x",
        f"[{valid}]",
        "{'a':'x'}",
        None,
    ]
    malformed += [
        valid + suffix
        for suffix in (',"x":1', ",{}", '],"x":[1', ',"whole":true}', "]}")
    ]
    fields = {
        "a": d.text("a"),
        "b": d.text("o.b"),
        "c": d.text("o.c"),
        "l": d.items("l", ELEMENT_FIELDS),
    }
    assert set(read(spark, fields, malformed)) == {(None,) * 4}
    assert evaluate(
        spark, d.is_json_object("v"), "v string", [*malformed, f" {valid}\n"]
    ) == [False] * len(malformed) + [True]


def test_invalid_array_element_keeps_its_position(spark):
    df = create_df(
        spark,
        "doc string",
        [
            ('{"l": [{"n": 1}, 7, null, {"n": 4}]}',),
            ('{"l": []}',),
            ('{"l": {"n": 5}}',),
        ],
    )
    flattened_df = d.flatten(
        d.extract_json_fields(df, "doc", {"l": d.items("l", ELEMENT_FIELDS)}),
        "l",
        ELEMENT_FIELDS,
        "place",
    )
    assert collect_sorted_tuples(flattened_df) == [(0, 1), (1, None), (2, None), (3, 4)]


def test_single_object_is_parsed_as_one_element_array(spark):
    docs = [
        '{"n": 1}',
        '[{"n": 2}, {"n": 3}]',
        "[]",
        "7",
        '[{"n": 4',
        '{"n": 5}}',
        "",
        None,
    ]
    arrays_df = create_df(spark, "doc string", zip(docs)).select(
        d.parse_object_or_array("doc", ELEMENT_FIELDS).alias("l")
    )
    assert collect_sorted_tuples(
        d.flatten(arrays_df, "l", ELEMENT_FIELDS, "place")
    ) == [(0, 1), (0, 2), (1, 3)]


def test_filtering_on_a_field_does_not_reparse_json(spark):
    df = spark.range(5).selectExpr("concat('{\"a\":', id, ',\"b\":2}') AS doc")
    parsed_df = d.extract_json_fields(
        df, "doc", {"a": d.identifier("a"), "b": d.text("b")}
    ).where("a > 1 AND b IS NOT NULL")
    assert executed_plan(parsed_df).count("from_json") == 1
