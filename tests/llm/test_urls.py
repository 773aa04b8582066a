"""Tests for URL filtering and rule mining. All URLs in this file are synthetic test data."""

import random
from itertools import combinations

from cartloom.llm import queries, urls
from cartloom.storage.tables import create_local_relation
from tests.llm.corpora import with_colliding_columns

LABELLED_URLS_DDL = "url string, blocked boolean"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/17#top",
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
    ("http://casino.com/FR/", "casino.com", "/FR/", None, "block"),
    ("x://com/de/a\nb://org/", "com", "/de/a\nb://org/", "com/de/", "block"),
    ("http://Éx.org?to=http://casino.com/", "Éx.org", "", None, "allow"),
    ("http://a.net/" + "x/" * 20_000, "a.net", "/" + "x/" * 20_000, None, "allow"),
    ("casino.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_site_rule_and_falls_back_to_mined_rules(spark):
    pages = with_colliding_columns(
        create_local_relation(spark, [case[:1] for case in CASES], "url string")
    )
    result = urls.apply_url_rules(
        pages, queries.SITE_RULES, [urls.TokenRule(("host:casino",), 9, 1.0)]
    )
    assert (
        list(
            map(
                tuple, result.select("url", "host", "path", "rule", "verdict").collect()
            )
        )
        == CASES
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    url_parts = [
        (rng.choice("abcd"), rng.choice("efg"), rng.choice("hijk")) for _ in range(600)
    ]
    examples = [
        (
            {f"host:{host}", f"path:{path}", f"query:{key}"},
            f"x://{host}/{path}/7?{key}=1",
            blocked,
        )
        for host, path, key in url_parts
        for blocked in [host == "a" or (path, key) == ("e", "h") or rng.random() < 0.1]
    ]
    expected = {}
    for size in (1, 2, 3):
        for itemset in map(
            frozenset,
            combinations(
                {token for tokens, _, _ in examples for token in tokens}, size
            ),
        ):
            labels = [blocked for tokens, _, blocked in examples if itemset <= tokens]
            if sum(labels) >= max(6, 0.9 * len(labels)) and not any(
                existing < itemset for existing in expected
            ):
                expected[itemset] = (sum(labels), sum(labels) / len(labels))
    labelled = create_local_relation(
        spark,
        [example[1:] for example in examples] + [("x://a/", None)],
        LABELLED_URLS_DDL,
    )
    actual = urls.mine_rules(
        with_colliding_columns(labelled), min_support=0.01, min_confidence=0.9
    )
    assert {frozenset(rule.tokens): rule[1:] for rule in actual} == expected and len(
        expected
    ) == 2


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_url = "x://spam/" + "/".join(f"w{i}" for i in range(200))
    rules = urls.mine_rules(
        create_local_relation(
            spark, [(long_url, True)] * 50 + [(None, False)] * 100, LABELLED_URLS_DDL
        )
    )
    assert [len(rule.tokens) for rule in rules] == [1] * 201


def test_co_occurring_tokens_produce_separate_rules(spark):
    slug = "/".join(f"w{i}" for i in range(400))
    examples = [
        (f"x://a/{slug}", True),
        (f"x://b/{slug}", False),
        ("x://a/", False),
    ] * 5
    rules = urls.mine_rules(create_local_relation(spark, examples, LABELLED_URLS_DDL))
    assert rules == sorted((("host:a", f"path:w{i}"), 5, 1.0) for i in range(400))


def test_rule_can_include_least_predictive_token_of_long_url(spark):
    slug = "de/eins-zwei-drei-vier-fuenf-sechs-sieben-acht"
    examples = (
        [(f"x://a.com/{slug}", True)] * 20
        + [(f"x://a.org/{slug}", False)] * 5
        + [("x://a.com/en", False)] * 99
    )
    rules = urls.mine_rules(create_local_relation(spark, examples, LABELLED_URLS_DDL))
    result = urls.apply_url_rules(
        create_local_relation(spark, [("x://a.com/blog/de/x",)], "url string"),
        [],
        rules,
    ).first()
    assert (result.verdict, result.mined_rule) == ("block", "host:com & path:de")


def test_mined_rules_match_brute_force_for_long_urls(spark):
    rng, letters = random.Random(0), "abcdefghijklmn"
    token_sets = [set(rng.sample(letters, rng.randint(10, 12))) for _ in range(300)]
    examples = [
        (
            tokens,
            set("abc") <= tokens or set("defghijk") <= tokens or rng.random() < 0.1,
        )
        for tokens in token_sets
    ]
    expected = {}
    for size in range(1, 13):
        for itemset in map(frozenset, combinations(letters, size)):
            labels = [blocked for tokens, blocked in examples if itemset <= tokens]
            if (
                sum(labels) >= 6
                and sum(labels) / len(labels) >= 0.9
                and not any(rule < itemset for rule in expected)
            ):
                expected[itemset] = (sum(labels), sum(labels) / len(labels))
    labelled = create_local_relation(
        spark,
        [("x:///" + "/".join(tokens), blocked) for tokens, blocked in examples],
        LABELLED_URLS_DDL,
    )
    actual = urls.mine_rules(labelled, min_support=0.02, min_confidence=0.9)
    assert {
        frozenset(token.removeprefix("path:") for token in rule.tokens): rule[1:]
        for rule in actual
    } == expected
    assert len(actual) == len(expected) and max(map(len, expected)) > 6


def test_urls_without_site_rule_are_blocked_only_for_blocklisted_host_words(
    spark, data_root
):
    unmatched = (
        queries.url_verdicts(spark, str(data_root / "sf0.1"))
        .where("rule IS NULL")
        .collect()
    )
    flagged = [
        bool(set(row.host.replace("-", ".").split(".")) & set(urls.BLOCKED_HOST_WORDS))
        for row in unmatched
    ]
    assert [row.verdict == "block" for row in unmatched] == flagged and any(flagged)


def test_empty_input_returns_no_rules_or_rows(spark):
    empty_df = create_local_relation(spark, [], LABELLED_URLS_DDL)
    assert (
        urls.mine_rules(empty_df) == []
        and urls.apply_url_rules(empty_df, [], []).collect() == []
    )
