"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest

from playmart.llm import privacy, queries
from playmart.llm.privacy import CHUNK_CHARS, find_revealing_terms, sanitise
from playmart.llm.tables import read_table
from tests.llm import plain
from tests.llm.plain import DOCUMENTS_SCHEMA, random_prose
from tests.support.compare import assert_rows


def run_sanitise(spark, rows, terms=(), taxonomy=None):
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS spans", "2 AS terms", "3 AS term", "4 AS row"
    )
    return sanitise(
        documents_df,
        spark.createDataFrame([(term,) for term in terms], "term string"),
        taxonomy,
    ).collect()


def test_entity_spans_match_reference_patterns(spark):
    fragments = [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "000000000000",
        "10.0.0.255",
        "1.2.3.256",
        "001.0255.3.4",
        "+1 (555) 010-9999",
        "a.b@c.de",
        "_x@y.z",
    ]
    fragments += list("0123456789") + list("..--  @@+()a😀é\n")
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(3_000)
    ]
    texts += [
        None,
        "",
        "1" * 50_000,
        "1 " * 50_000,
        "a@" + "b." * 50_000,
        "+1" + " " * 50_000,
        "😀 a@b.co 1.2.3.4 " * 3_000,
    ]
    for row in run_sanitise(spark, list(enumerate(texts))):
        text = texts[row.row.doc_id]
        expected = [] if text == "1" * 50_000 else plain.entity_spans(text)
        assert [
            (span.kind, span.start, span.end) for span in row.spans
        ] == expected, text[:200]


def test_scans_long_non_matching_run_in_linear_time(spark):
    assert run_sanitise(spark, [(1, "a1" * 1_000_000 + " x@y.zz")])[0].text.endswith(
        "a1 <EMAIL>"
    )


def test_masks_long_text_with_many_entities_in_linear_time(spark):
    template = "écrivez à {} et attendez la réponse\n"
    start_time = time.monotonic()
    [masked] = run_sanitise(spark, [(1, template.format("x@y.zz") * 50_000)])
    assert masked.text == template.format("<EMAIL>") * 50_000
    assert time.monotonic() - start_time < 120


def test_preserves_surrounding_text_across_chunk_boundaries(spark):
    lengths = [0, *range(CHUNK_CHARS - 8, CHUNK_CHARS + 2), 3 * CHUNK_CHARS]
    fillers = [("😀é\n" * length)[:length] for length in lengths]
    templates = [
        f"{before}{{0}} {after}{{0}}{before}" for before in fillers for after in fillers
    ]
    masked = run_sanitise(
        spark,
        [
            (doc_id, template.format("x@y.zz"))
            for doc_id, template in enumerate(templates)
        ],
    )
    assert {row.row.doc_id: row.text for row in masked} == dict(
        enumerate(t.format("<EMAIL>") for t in templates)
    )


def test_replaces_spans_and_leaves_clean_text_unchanged(spark):
    taxonomy_df = spark.createDataFrame(
        [("Quillby", ["Marsh", "village"])], "term string, broader array<string>"
    )
    rows = [
        (1, "😀 Zorvath of QUILLBY, zorvaths: z@x.org, 10.1.2.3."),
        (2, "call +4111 1111 1117 now"),
        (3, None),
        (4, " clean\ttext 12 "),
        (4, " clean\ttext 12 "),
        (None, "z@x.org"),
    ]
    expected = [
        "😀 <REDACTED> of village, zorvaths: <EMAIL>, <IP>.",
        "call <PHONE> now",
        None,
        rows[3][1],
        rows[3][1],
        "<EMAIL>",
    ]
    result = run_sanitise(spark, rows, ["zorvath", "quillby", "marsh"], taxonomy_df)
    assert_rows(
        [(row.row.doc_id, row.text, row.row.row) for row in result],
        [(row[0], text, 4) for row, text in zip(rows, expected, strict=True)],
    )


def test_flags_terms_that_rarely_occur_without_an_entity(spark):
    texts = [
        f"{random_prose(30, i)} Zorvath the baker wrote from Z@x.org in Quillby {random_prose(30, 100 + i)}"
        for i in range(10)
    ]
    texts += ["Ask Zorvath."] + [
        f"The baker wrote {random_prose(20, 200 + i)} from the well in town"
        for i in range(85)
    ]
    texts += ["Copied often by Yllion, y@x.org"] * 3 + [None]
    terms_df = find_revealing_terms(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA), strictness=1.1
    )
    assert_rows(
        terms_df, [("quillby", 1.0), ("zorvath", 1 + math.log(10 / 11) / math.log(10))]
    )


def test_flags_revealing_term_regardless_of_distance_to_entity(spark):
    texts = [f"Zorvath wrote {random_prose(300, 2 * i)} z@x.org" for i in range(10)]
    texts += [f"Someone wrote {random_prose(300, 100 + 2 * i)}" for i in range(90)]
    documents_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    terms_df = find_revealing_terms(documents_df)
    assert_rows(terms_df, [("zorvath", 1.0)])
    masked = sanitise(documents_df, terms_df).where("row.doc_id = 0").first().text
    assert masked == f"<REDACTED> wrote {random_prose(300, 0)} <EMAIL>"


def test_personal_data_query_returns_term_and_pattern_spans(spark, tmp_path):
    texts = [f"Zorvath wrote {random_prose(30, 2 * i)} z@x.org" for i in range(10)]
    texts += [f"Someone wrote {random_prose(30, 100 + 2 * i)}" for i in range(90)]
    spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = [
        f"term:0:7,email:{len(text) - 7}:{len(text)}" if "@" in text else ""
        for text in texts
    ]
    assert_rows(
        queries.personal_data(spark, str(tmp_path)).select("doc_id", "spans"),
        enumerate(expected_spans),
    )


def test_revealing_terms_match_brute_force(spark):
    rng = random.Random(3)
    names = plain.random_words(12, 3)
    texts = []
    for i in range(300):
        person_ids = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        words = [
            names[person_id] for person_id in person_ids if rng.random() < 0.7
        ] + plain.random_words(60, i, 3_000)
        words += [
            f"{names[person_id]}@x.org and 10.0.0.{person_id // 2}"
            for person_id in person_ids
            if rng.random() < 0.9
        ]
        texts += [" ".join(words)] * rng.choice([1, 1, 3])
    terms = [set(re.findall("[a-z]+", text)) for text in texts]
    entities = [
        {text[start:end] for _, start, end in plain.entity_spans(text)}
        for text in texts
    ]
    doc_freq = Counter(term for doc_terms in terms for term in doc_terms)
    expected = {}
    for entity in set().union(*entities):
        entity_doc_ids = [
            i for i, doc_entities in enumerate(entities) if entity in doc_entities
        ]
        for term in set().union(*(terms[i] for i in entity_doc_ids)) - {"x", "org"}:
            matching_texts = [texts[i] for i in entity_doc_ids if term in terms[i]]
            disclosure = 1 + math.log(len(matching_texts) / doc_freq[term]) / math.log(
                len(texts) / len(entity_doc_ids)
            )
            if len(set(matching_texts)) >= 3 and disclosure >= 1 / 1.2:
                expected[term] = max(disclosure, expected.get(term, 0))
    assert set(names) & set(expected) and set(expected) - set(names)
    terms_df = find_revealing_terms(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA), strictness=1.2
    )
    assert_rows(terms_df, list(expected.items()))


def test_document_with_many_entities_is_split_across_partitions(spark, monkeypatch):
    original_entity_blocks = privacy._entity_blocks
    block_dfs = []
    monkeypatch.setattr(
        privacy,
        "_entity_blocks",
        lambda *args: block_dfs.append(original_entity_blocks(*args)) or block_dfs[-1],
    )
    names = [
        "name" + f"{i:04}".translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(2_000)
    ]
    entries = [f"{name} 10.0.{i // 250}.{i % 250}" for i, name in enumerate(names)]
    texts = [
        f"{greeting} {entry}" for entry in entries for greeting in ("hello", "goodbye")
    ] + [", ".join(entries)]
    terms_df = find_revealing_terms(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    assert_rows(terms_df.select("term"), [(name,) for name in names])
    pair_counts_df = block_dfs[0].selectExpr(
        "spark_partition_id() AS task", "size(entities) * size(terms) AS pairs"
    )
    pairs_per_partition = [
        row[1] for row in pair_counts_df.groupBy("task").sum("pairs").collect()
    ]
    assert max(pairs_per_partition) < sum(pairs_per_partition) / 2


def test_text_is_shuffled_once_when_broadcast_is_disabled(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA)
    terms_df = spark.createDataFrame([("a",)], "term string")
    sanitise(documents_df, terms_df).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert re.findall(r"(row|text)#", " ".join(exchange_inputs)) == ["row"]


def test_entity_in_every_document_has_no_revealing_terms(spark):
    documents_df = spark.createDataFrame(
        [(i, f"write to a@b.cc {i}") for i in range(5)], DOCUMENTS_SCHEMA
    )
    assert find_revealing_terms(documents_df).collect() == []


def test_sample_matches_reference_patterns(spark, sample):
    expected = []
    for row in read_table(spark, sample, "documents").collect():
        spans = plain.entity_spans(row.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in plain.ENTITY_PATTERNS
                ),
                digest,
            )
        )
    assert_rows(queries.personal_data(spark, sample).drop("spans", "n_term"), expected)


@pytest.mark.parametrize("query", [queries.personal_data, queries.url_verdicts])
def test_query_plan_has_no_python_udfs(spark, sample, query, capsys):
    query(spark, sample).explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_input(spark):
    documents_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert sanitise(documents_df, find_revealing_terms(documents_df)).collect() == []
