"""Tests for validating and parsing raw JSON records. The corrupted records here are synthetic."""

import json
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.plans import queries as plans
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources import queries as sources
from playmart.sources.manifest import (
    FieldPath,
    ManifestError,
    paths_from_keys,
    paths_from_column_names,
    parse_manifest,
)
from playmart.sources.records import validate_records
from tests.support.compare import assert_rows, to_tuples
from tests.support.records import (
    invalid_records,
    validate_record,
    validate_snapshot,
    parse_object,
)
from tests.support.snapshots import make_df

SMALL_TABLE = Table(
    "small",
    {"t": "string", "s": "smallint", "b": "bigint", "d": "double"},
    widths={"t": 4},
)

GOOD = {
    "{}": (None, None, None, None),
    ' \t{"d": 1.5, "t": "éé", "extra": [1, {"a": 2}]}\r\n': ("éé", None, None, 1.5),
    '{"t": "", "s": "", "b": null, "d": ""}': ("", None, None, None),
    '{"t": "12", "s": "-32768", "b": "1.5E3", "d": "-2e-3"}': (
        "12",
        -32768,
        1500,
        -0.002,
    ),
    '{"b": 1.540919166796E12, "s": 200.0, "d": 7}': (None, 200, 1540919166796, 7.0),
    '{"b": 9223372036854775807, "s": -0}': (None, 0, 2**63 - 1, None),
    '{"b": 9007199254740993.0}': (None, None, 2**53 + 1, None),
    '{"t": "\\ud83c\\udfb5"}': ("🎵", None, None, None),
    '{"\\u0074": "null", "T": 5, "end": 1}': ("null", None, None, None),
    '{"extra": {"a": 1, "a": 2}, "t": "ok"}': ("ok", None, None, None),
}

MALFORMED_RECORDS = [
    "{bad",
    '{"t": "a"',
    '{"t": "a"}{"t": "b"}',
    '{"t": "a"},{"t": "b"}',
    '{"t": "a"}]',
    '{"t": "a"},{"end": "0"}] and more',
    '{"t": "a"},"0"] and more',
    '{"t": "a"} x',
    '[{"t": "a"}]',
    "[]",
    "null",
    "12",
    '"text"',
    '{"t": "a", "t": "a"}',
    '{"x": 1, "\\u0078": 2}',
    "{'t': 'a'}",
    '{"d": NaN}',
    '{"x": [Infinity]}',
    '{"s": 01}',
    '{"t": "a",}',
    '{"x": "a\tb"}',
    '{"x": "\\q"}',
    '{"x": [1,,2], "t": "a"}',
    '{"t": "a"} // note',
    "\u00a0",
    '\ufeff{"t": "a"}',
]

INVALID_FIELD_CASES = {
    '{"t": "ééa"}': ("too_wide", "t"),
    '{"t": 12}': ("bad_value", "t"),
    '{"t": true}': ("bad_value", "t"),
    '{"t": []}': ("bad_value", "t"),
    '{"t": {"a": 1, "a": 2}}': ("bad_value", "t"),
    '{"s": 32768}': ("bad_value", "s"),
    '{"s": 1.5}': ("bad_value", "s"),
    '{"s": 1e-30}': ("bad_value", "s"),
    '{"s": " 1"}': ("bad_value", "s"),
    '{"s": "1\\n"}': ("bad_value", "s"),
    '{"s": "+1"}': ("bad_value", "s"),
    '{"s": "007"}': ("bad_value", "s"),
    '{"s": false}': ("bad_value", "s"),
    '{"b": 9223372036854775808}': ("bad_value", "b"),
    '{"b": "1e400"}': ("bad_value", "b"),
    '{"d": "NaN"}': ("bad_value", "d"),
    '{"d": "1d"}': ("bad_value", "d"),
    '{"d": 1e999}': ("bad_value", "d"),
    '{"d": "x", "s": 0.5, "t": "toolong"}': ("too_wide", "t"),
}


def run_validation(spark, texts, table=SMALL_TABLE, paths=None) -> list[tuple]:
    """Validate each text and return its (outcome, invalid column, parsed row), in input order."""
    lines = [
        {"path": "file", "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts)
    ]
    records_df = make_df(spark, "log_lines", lines).withColumnRenamed("line", "record")
    result_df = validate_records(
        records_df, table, paths or paths_from_column_names(table)
    ).select("line_no", "outcome", "column_name", *table.columns)
    return [
        (outcome, column, tuple(row) if outcome == "good" else None)
        for _, outcome, column, *row in sorted(to_tuples(result_df))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_classifies_records_as_good_blank_malformed_or_invalid(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {text: ("good", None, row) for text, row in GOOD.items()}
    expected |= {text: ("blank", None, None) for text in ("", " \t", "\r\n")}
    expected |= {text: ("malformed", None, None) for text in MALFORMED_RECORDS}
    expected |= {text: (*error, None) for text, error in INVALID_FIELD_CASES.items()}
    assert dict(zip(expected, run_validation(spark, expected), strict=True)) == expected
    assert {
        text: tuple(validate_record(text, SMALL_TABLE, list(SMALL_TABLE.columns)))
        for text in expected
    } == expected


JSON_NUMBERS = st.one_of(
    st.integers(-(2**64), 2**64),
    st.integers(-40_000, 40_000),
    st.floats(-1e15, 1e15),
    st.decimals(places=1),
)
JSON_VALUES = st.one_of(
    st.one_of(
        st.none(),
        st.booleans(),
        st.text(max_size=4),
        st.lists(st.integers(), max_size=1),
    ).map(json.dumps),
    JSON_NUMBERS.map(str),
    JSON_NUMBERS.map(lambda number: f'"{number}"'),
)
JSON_OBJECTS = st.lists(
    st.tuples(st.sampled_from("tsbdx"), JSON_VALUES), max_size=3
).map(
    lambda members: "{" + ",".join(f'"{key}":{value}' for key, value in members) + "}"
)
CORRUPTED_JSON = st.builds(
    lambda text, pos, noise: text[:pos] + noise + text[pos + 1 :],
    JSON_OBJECTS,
    st.integers(0, 20),
    st.text('{}[]",: \\0', max_size=2),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.one_of(JSON_OBJECTS, CORRUPTED_JSON), min_size=60, max_size=120))
def test_random_records_match_reference_json_parser(spark, texts):
    assert run_validation(spark, texts) == [
        tuple(validate_record(text, SMALL_TABLE, list(SMALL_TABLE.columns)))
        for text in texts
    ]


def test_manifest_paths_map_to_columns_by_position_and_support_nested_fields(spark):
    paths = parse_manifest(
        json.dumps({"jsonpaths": ["$['a b']['c']", "$.list[1].n", '$["N"]', "$.n"]}),
        SMALL_TABLE,
    )
    texts = [
        '{"a b": {"c": "hi"}, "list": [0, {"n": "3"}], "N": 4, "n": 5}',
        '{"a b": 1, "list": []}',
        '{"a b": {"c": 1}}',
    ]
    assert run_validation(spark, texts, paths=paths) == [
        ("good", None, ("hi", 3, 4, 5.0)),
        ("good", None, (None, None, None, None)),
        ("bad_value", "t", None),
    ]


def test_one_key_can_map_to_two_columns(spark):
    assert run_validation(
        spark, ['{"it\'s": "12"}'], paths=paths_from_keys(["it's", "it's", "b", "d"])
    ) == [("good", None, ("12", 12, None, None))]


@pytest.mark.parametrize(
    "text",
    [
        "not json",
        "[]",
        '{"paths": []}',
        '{"jsonpaths": ["$.a", "$.b", "$.c"]}',
        '{"jsonpaths": ["$.a", "$.b", "$.c", "$.d", "$.e"]}',
        '{"jsonpaths": ["$.a", "$.b", "$.c", "$.d[*]"]}',
        '{"jsonpaths": ["$.a", "$.b", "$.c", "$"]}',
        '{"jsonpaths": ["$.a", "$.b", "$.c", 4]}',
    ],
)
def test_invalid_manifest_is_rejected(text):
    with pytest.raises(ManifestError):
        parse_manifest(text, SMALL_TABLE)


def test_manifest_splits_path_at_first_key():
    table = Table("one", {"a": "int"})
    assert parse_manifest('{"jsonpaths": ["$.x[0][\'y.z\']"]}', table) == [
        FieldPath("x", "$[0]['y.z']")
    ]


@pytest.fixture(scope="module")
def judged(snapshot):
    return validate_snapshot(snapshot)


def test_width_violations_are_counted_per_column(spark, snapshot, judged):
    counts = Counter(
        (r.table.name, r.verdict.column)
        for r in judged
        if r.verdict.outcome == "too_wide"
    )
    assert_rows(
        sources.width_refusals(spark, snapshot),
        [(*key, count) for key, count in counts.items()],
    )


def test_previews_return_rows_that_would_be_loaded(spark, snapshot, judged):
    valid = [record for record in judged if record.verdict.outcome == "good"]
    numeric_indices = [
        index
        for index, dtype in enumerate(STAGING_EVENTS.columns.values())
        if dtype != "string"
    ]
    song_rows = [(*r.verdict.row, r.path) for r in valid if r.table == STAGING_SONGS]
    event_rows = [
        (r.path, r.line_no, *(r.verdict.row[i] for i in numeric_indices))
        for r in valid
        if r.table == STAGING_EVENTS
    ]
    assert_rows(sources.parsed_song_files(spark, snapshot), song_rows)
    assert_rows(sources.parsed_log_numbers(spark, snapshot), event_rows)


def test_client_details_are_extracted_from_nested_field(spark, snapshot, judged):
    expected = []
    for record in judged:
        result = validate_record(
            record.text, sources.CLIENT_DETAILS, ["userId", "ts", "appBuild", "absent"]
        )
        if record.table == STAGING_EVENTS and result.outcome == "good":
            expected.append(
                (
                    *result.row[:3],
                    dict(parse_object(record.text).get("device", [])).get("kind"),
                    record.path,
                )
            )
    assert_rows(sources.client_details(spark, snapshot), expected)


def test_each_folder_loads_atomically(spark, snapshot, judged):
    records_by_folder = defaultdict(list)
    for record in judged:
        records_by_folder[record.table.name, record.path.rpartition("/")[0]].append(
            record
        )
    expected = []
    for key, records in records_by_folder.items():
        num_records = sum(r.verdict.outcome != "blank" for r in records)
        num_invalid = len(invalid_records(records))
        expected.append(
            (
                *key,
                len({r.path for r in records}),
                num_records,
                num_invalid,
                *(("failed", 0) if num_invalid else ("loaded", num_records)),
            )
        )
    assert_rows(plans.load_all_or_nothing(spark, snapshot), expected)
