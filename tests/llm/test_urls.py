"""Tests for listed URL rules on known cases, and mined rules against brute-force itemset counts.

All URLs are synthetic test data.
"""

import itertools
import random
from collections import Counter

import pytest

from ladlework.llm import urls
from ladlework.llm.jobs import URL_POLICY
from tests.llm.samples import assert_columns_preserved, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "url string, verdict string"
LONG_URL = "http://long.example/" + "/".join(
    map("".join, itertools.product("abcdefg", repeat=2))
)


def generate_labelled_urls(seed):
    """Yield (url, verdict) rows, blocking "free" hosts with a "games" path, plus 2% label noise."""
    rng = random.Random(seed)
    for _ in range(400):
        host = "-".join(rng.sample(["free", "news", "best", "town"], 2))
        section = rng.choice(["games", "sport", "cars"])
        is_blocked = ("free" in host and section == "games") != (rng.random() < 0.02)
        yield f"https://{host}.example/{section}/{rng.randrange(999)}", (
            "block" if is_blocked else "allow"
        )


@pytest.fixture(scope="module")
def examples(spark):
    invalid_rows = [
        (None, "block"),
        ("no scheme", "allow"),
        ("http://a.example", None),
        (LONG_URL, "?"),
    ]
    return with_conflicting_columns(
        table(spark, [*generate_labelled_urls(1), *invalid_rows], LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def rules(examples):
    return urls.mine_rules(examples, min_support=0.05)


def test_listed_rules_use_longest_match(spark):
    cases = [
        (
            "http://A.Example.COM/en/x?q#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=x://net/es/", "example.com", "", None, None),
        ("://net/fr/a\nb#c", "net", "/fr/a\nb", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(spark, [case[:1] for case in cases], "url string")
    assert_same_rows(urls.apply_listed_rules(pages_df, URL_POLICY), cases)


def test_url_tokens_have_component_prefix_and_masked_numbers(spark):
    page_df = table(
        spark, [("http://Free-Bets.example/en/en/p12.html?page=3#top",)], "url string"
    )
    expected = (
        "host:free host:bets host:example path:en path:p0 path:html query:page query:0"
    )
    assert page_df.select(urls.url_tokens()).first()[0] == expected.split()


def test_mined_rules_match_brute_force(examples, rules):
    itemset_counts, rule_counts = Counter(), Counter()
    for url_tokens, verdict in (
        examples.limit(400).select(urls.url_tokens(), "verdict").collect()
    ):
        itemsets = [
            x
            for size in (1, 2, 3)
            for x in itertools.combinations(sorted(url_tokens), size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((tokens, verdict) for tokens in itemsets)
    candidates = [
        (*rule, count / 400, count / itemset_counts[rule[0]])
        for rule, count in rule_counts.items()
    ]
    strong_rules = [rule for rule in candidates if rule[2] >= 0.05 and rule[3] >= 0.9]
    expected = [
        (list(tokens), verdict, support, confidence)
        for tokens, verdict, support, confidence in strong_rules
        if not any(
            set(x) < set(tokens) and v == verdict and c >= confidence
            for x, v, _, c in strong_rules
        )
    ]
    assert (["host:free", "path:games"], "block") in [rule[:2] for rule in expected]
    assert_same_rows(
        rules.select("tokens", "verdict", "support", "confidence"), expected
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_index_finds_best_rule_for_unseen_urls(spark, rules):
    pages_df = table(spark, generate_labelled_urls(2), LABELLED_SCHEMA).withColumn(
        "held", urls.url_tokens()
    )
    ranked = sorted(
        rules.select("confidence", "support", "verdict", "tokens").collect()
    )
    classified = urls.apply_mined_rules(pages_df, rules).collect()
    for page in classified:
        matches = [
            " ".join(rule.tokens)
            for rule in ranked
            if set(rule.tokens) <= set(page.held)
        ]
        assert page.mined_rule == (matches[-1] if matches else None)
    assert (
        sum((page.mined_verdict or "allow") == page.verdict for page in classified)
        >= 0.95 * 400
    )


def test_listed_rules_take_precedence_and_null_or_empty_urls_are_allowed(spark, rules):
    segments = map("".join, itertools.product("abcdefghij", repeat=5))
    very_long_url = f"http://free.org/{'/'.join(segments)}/games"
    cases = [
        ("http://free.com/games", "allow"),
        *[("http://free.org/games", "block")] * 2,
    ]
    cases += [(None, "allow"), ("", "allow"), (very_long_url, "block")]
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url string")
    )
    classified_df = urls.filter_urls(pages_df, URL_POLICY, rules)
    assert_columns_preserved(classified_df, "host", "path", "rule", "verdict")
    assert_same_rows(classified_df.select("url", "verdict"), cases)


def test_mines_all_tokens_of_repeated_long_url(spark):
    rules_df = urls.mine_rules(
        table(spark, [(LONG_URL, "block")] * 50, LABELLED_SCHEMA)
    )
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * 51


def test_rule_combines_distant_tokens(spark):
    cases = [
        (
            f"{LONG_URL.replace('long', host)}?{query}",
            "block" if is_blocked else "allow",
        )
        for host, query in itertools.product(["free", "news"], ["games", "cars"])
        for is_blocked in [(host, query) == ("free", "games")]
    ]
    # The rule needs three supporting URLs, so the long and short URLs must be counted together.
    rows = [*cases * 2, *cases[1:], ("http://free.example?games", "block")]
    rules_df = urls.mine_rules(table(spark, rows, LABELLED_SCHEMA))
    block_rules_df = rules_df.filter("verdict = 'block'").select(
        "tokens", "support", "confidence"
    )
    assert_same_rows(
        block_rules_df, [(["host:free", "query:games"], 3 / len(rows), 1.0)]
    )
    pages_df = table(spark, [case[:1] for case in cases], "url string")
    assert_same_rows(
        urls.filter_urls(pages_df, [], rules_df).select("url", "verdict"), cases
    )


@pytest.mark.parametrize(
    "start", ["http://a", "http://a/b/c/d/e/f/g/h"], ids=["narrow", "wide"]
)
def test_mines_four_token_rule(spark, start):
    choices = itertools.product("sw", "tx", "uy", "vz")
    rows = [
        (f"{start}?{'&'.join(x)}", "allow" if i else "block")
        for i, x in enumerate(choices)
    ]
    block_rules_df = urls.mine_rules(table(spark, rows * 3, LABELLED_SCHEMA)).filter(
        "verdict = 'block'"
    )
    assert [rule.tokens for rule in block_rules_df.collect()] == [
        [f"query:{x}" for x in "stuv"]
    ]


def test_empty_table(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert urls.filter_urls(empty_df, [], urls.mine_rules(empty_df)).collect() == []
