import random
from itertools import combinations

import pytest

from playmart.llm import rule_search
from playmart.llm.queries import SITE_RULES, url_verdicts
from playmart.llm.url_filter import classify_urls, mine_rules
from tests.support.compare import assert_rows

LABELLED_URLS_SCHEMA = "url string, bad boolean"
PAGES_SCHEMA = "page_id long, url string"


def test_mined_rules_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for _ in range(1_500):
        host, path = rng.sample(["win", "news", "shop", "free", "blog"], 2), rng.sample(
            ["bonus", "en", "faq", "pills"], 2
        )
        is_risky = ("win" in host and "bonus" in path) or {"free", "shop"} == set(host)
        tokens = {f"host:{word}" for word in host} | {f"path:{word}" for word in path}
        rows.append(
            (
                f"http://{'.'.join(host)}/{'/'.join(path)}",
                rng.random() < (0.95 if is_risky else 0.1),
                tokens,
            )
        )
    expected_rules = {}
    for size in range(1, 5):
        for rule in combinations(sorted(set().union(*(row[2] for row in rows))), size):
            labels = [is_bad for _, is_bad, tokens in rows if tokens.issuperset(rule)]
            if (
                sum(labels) >= 30
                and sum(labels) / len(labels) >= 0.8
                and not any(
                    set(existing_rule) < set(rule) for existing_rule in expected_rules
                )
            ):
                expected_rules[rule] = (sum(labels), sum(labels) / len(labels))
    labelled_df = spark.createDataFrame(
        [row[:2] for row in rows] + [(None, None), ("http://win.x/bonus", None)],
        LABELLED_URLS_SCHEMA,
    )
    rules_df = mine_rules(labelled_df, min_support=0.02)
    assert ("host:win", "path:bonus") in expected_rules
    assert_rows(
        rules_df.select("tokens", "support", "confidence"),
        [(list(rule), *metrics) for rule, metrics in expected_rules.items()],
    )

    urls = [
        "https://WIN.other.com/x/Bonus?id=1",
        "https://win.other.com/faq",
        "https://bonus.com/win",
        "https://win.org/fr/bonus",
    ]
    classified_df = classify_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA), SITE_RULES, rules_df
    )
    rule = "host:win path:bonus"
    assert_rows(
        classified_df.select("page_id", "verdict", "mined_rule"),
        [
            (0, "block", rule),
            (1, "allow", None),
            (2, "allow", None),
            (3, "allow", rule),
        ],
    )


def test_long_bad_url_yields_single_token_rules(spark):
    long_url = "http://spam.biz/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rules = mine_rules(
        spark.createDataFrame(
            [(long_url, True)] * 50 + [("http://fine.biz/", False)] * 50,
            LABELLED_URLS_SCHEMA,
        )
    ).collect()
    assert len(rules) == 65 and all(
        len(rule.tokens) == 1 and rule.confidence == 1 for rule in rules
    )


@pytest.mark.parametrize("narrow_items", [rule_search.NARROW_ITEMS, 5])
def test_mined_rules_match_brute_force_for_long_urls(spark, monkeypatch, narrow_items):
    monkeypatch.setattr(rule_search, "NARROW_ITEMS", narrow_items)
    rng, rows = random.Random(2), []
    for _ in range(600):
        keywords = rng.choices(
            [["free", "gratis", "win"], ["free", "gratis"], ["win"]], [1, 3, 3]
        )[0]
        is_risky = len(keywords) == 3
        words = keywords + rng.sample(
            "abcdefghi", 8 if is_risky or rng.random() < 0.2 else 1
        )
        words += ["pills"] * (is_risky and rng.random() < 0.5)
        rows.append(
            (words, rng.random() < (0.95 if is_risky else 0.4 * (len(words) > 8)))
        )
    expected_rules = {}
    for size in range(1, 14):
        for rule in combinations(
            sorted({word for words, _ in rows for word in words}), size
        ):
            if not any(
                set(existing_rule) < set(rule) for existing_rule in expected_rules
            ):
                labels = [is_bad for words, is_bad in rows if set(rule) <= set(words)]
                if sum(labels) >= 10 and sum(labels) / len(labels) >= 0.8:
                    expected_rules[rule] = (sum(labels), sum(labels) / len(labels))
    assert {("pills",), ("free", "win"), ("gratis", "win")} <= set(expected_rules)
    rules_df = mine_rules(
        spark.createDataFrame(
            [(f"http:///{'/'.join(words)}", is_bad) for words, is_bad in rows],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert_rows(
        rules_df.select("tokens", "support", "confidence"),
        [
            ([f"path:{word}" for word in rule], *metrics)
            for rule, metrics in expected_rules.items()
        ],
    )
    classified_df = classify_urls(
        spark.createDataFrame(
            [(1, "http://a/gratis/win"), (2, "http://a/win")], PAGES_SCHEMA
        ),
        [],
        rules_df,
    )
    assert_rows(
        classified_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_finds_rule_among_frequent_uninformative_query_keys(spark):
    rng, rows = random.Random(3), []
    keys = [a + b for a in "abcde" for b in "abcdef"]
    for _ in range(1_000):
        host = rng.choice(["win", "news", "shop", "blog"])
        path = rng.choice(["bonus", "faq", "en", "de"])
        query = "&".join(key for key in keys if rng.random() < 0.95)
        rows.append(
            (
                f"http://{host}/{path}?{query}",
                (host, path) == ("win", "bonus") or rng.random() < 0.25,
            )
        )
    expected_support = sum(url.startswith("http://win/bonus") for url, _ in rows)
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert_rows(
        rules_df.drop("anchor"), [(["host:win", "path:bonus"], expected_support, 1.0)]
    )


def test_always_cooccurring_tokens_are_mined_as_one_item(spark):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    path = "/".join(words)
    rows = [
        (f"http://win/{path}", True),
        (f"http://news/{path}", False),
        ("http://win/", False),
    ] * 50
    expected = [(["host:win", f"path:{word}"], "host:win", 50, 1.0) for word in words]
    assert_rows(mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA)), expected)


def test_applies_site_rules_to_edge_case_urls_without_labels(spark):
    cases = [
        ("http://a.NET/x", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?next=/x", "a.net", "", None, "allow"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        ("http://a.net:80/x", "a.net:80", "/x", None, "allow"),
        (
            "https://m.example.net/en/1#top",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        (
            "x?y://Example.com/de/a://b?c",
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        (
            "://É.org/fr/\n" + "x" * 100_000,
            "É.org",
            "/fr/\n" + "x" * 100_000,
            "org/fr/",
            "allow",
        ),
        ("a.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    pages_df = spark.createDataFrame(
        [(i, case[0]) for i, case in rows], PAGES_SCHEMA
    ).selectExpr("*", "1 AS host", "2 AS rule")
    rules_df = mine_rules(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    assert_rows(
        classify_urls(pages_df, SITE_RULES, rules_df).drop("mined_rule", "confidence"),
        [(i, *case[1:]) for i, case in rows],
    )
    assert classify_urls(pages_df.limit(0), [], rules_df).collect() == []


def test_url_verdicts_query_blocks_unlabelled_pages_with_mined_rule(spark, tmp_path):
    urls = [
        f"https://{host}.example.com/{path}"
        for host in ("win", "news")
        for path in ("bonus", "faq")
    ] * 30
    labels = [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(80)]
    spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path)).select(
        "page_id", "rule", "verdict"
    )
    assert_rows(
        verdicts_df,
        [
            (page_id, None, "allow" if page_id % 4 else "block")
            for page_id in range(120)
        ],
    )
