"""Test listed and mined URL rules. All URLs are synthetic."""

from itertools import combinations
from random import Random

import pytest

from pricetrail.llm.association import MinedRule
from pricetrail.llm.queries import URL_RULES
from pricetrail.llm.url_filter import ListedRule, classify_urls, mine_rules
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


def judged(spark, urls, listed_rules, mined_rules=()):
    pages_df = make_df(
        spark,
        "url string; host int; rule int; tokens int",
        [(url, 1, 2, 3) for url in urls],
    )
    return classify_urls(pages_df, listed_rules, mined_rules)


def make_examples(spark, rows):
    return make_df(
        spark, "url string; blocked boolean; tokens int", [(*row, 3) for row in rows]
    )


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = [
        ("https://shop.COM/en/1?x#y", "shop.com", "/en/1", "com/", "allow"),
        (
            "http://a.b.Example.com/en/",
            "a.b.example.com",
            "/en/",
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
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("a/b://NET/fr/x\n://c#d", "net", "/fr/x\n://c", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "://")
        ],
    ]
    result_df = judged(spark, [case[0] for case in cases], URL_RULES)
    assert_same_rows(
        collect_rows(result_df, "url", "host", "path", "rule", "verdict"), cases
    )


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark):
    mined_rules = [
        MinedRule(("path:win", "host:bets"), 9, 0.96),
        MinedRule(("query:ref",), 5, 1.0),
    ]
    listed_rules = [
        ListedRule("allow", "bets.org", "/"),
        ListedRule("allow", "tie", "/"),
    ]
    expected = {
        "http://big-bets.test/WIN/7": ("block", "host:bets path:win"),
        "http://bets.test/win?ref=" + "x/" * 50_000: ("block", "query:ref"),
        "http://win.test/bets": ("allow", None),
        "http://bets.org/win": ("allow", None),
        "http://tie/": ("block", None),
    }
    result_df = judged(
        spark, expected, [*listed_rules, ListedRule("block", "tie", "/")], mined_rules
    )
    assert {
        row[0]: row[1:]
        for row in collect_rows(result_df, "url", "verdict", "mined_rule")
    } == expected


@pytest.mark.parametrize("shape", [{}, {"basket_size": 1}])
def test_mined_rules_match_brute_force(spark, shape):
    rng, rows, baskets = Random(1), [], []
    for _ in range(1_500):
        path = rng.sample(["free", "pills", "win", "news", "cash", "blog", "now"], 3)
        is_spam = {"free", "pills"} <= set(path) or {"win", "cash", "now"} <= set(path)
        host, blocked = rng.choice("abc"), is_spam != (rng.random() < 0.02)
        rows.append((f"http://{host}/{'/'.join(path)}", blocked))
        baskets.append(({f"host:{host}", *[f"path:{word}" for word in path]}, blocked))

    expected = {}
    for size in range(1, 5):
        for rule in map(
            frozenset, combinations(set.union(*[tokens for tokens, _ in baskets]), size)
        ):
            labels = [blocked for tokens, blocked in baskets if rule <= tokens]
            is_strong = sum(labels) >= 10 and sum(labels) / len(labels) >= 0.9
            if is_strong and not any(shorter_rule < rule for shorter_rule in expected):
                expected[rule] = (sum(labels), sum(labels) / len(labels))

    examples_df = make_examples(
        spark, [*rows, (None, True), ("http://a/free/pills", None)]
    )
    rules = mine_rules(examples_df, min_examples=10, min_confidence=0.9, **shape)
    assert {
        frozenset(rule.tokens): (rule.support, rule.confidence) for rule in rules
    } == expected
    assert frozenset({"path:free", "path:pills"}) in expected and len(expected) >= 2


def test_duplicated_long_url_yields_only_single_token_rules(spark):
    spam_url = "http://site.test/" + "/".join(f"w{n}" for n in range(60))
    rules = mine_rules(
        make_examples(
            spark, [(spam_url, True)] * 50 + [("http://site.test/", False)] * 100
        )
    )
    assert sorted(rule.tokens for rule in rules) == sorted(
        (f"path:w{n}",) for n in range(60)
    )


def test_mines_frequent_token_rule_among_many_rarer_tokens(spark):
    def make_url(omitted_index, suffix):
        filler = "/".join(f"w{n}" for n in range(20) if n != omitted_index)
        return f"http://site.test/{filler}/{suffix}"

    suffix_labels = {"free/pills": True, "free": False, "pills": False}
    rows = [
        (make_url(n, suffix), blocked)
        for n in range(20)
        for suffix, blocked in suffix_labels.items()
    ]
    rows += [("http://site.test/free", False), ("http://site.test/pills", False)] * 50
    rules = mine_rules(make_examples(spark, rows))
    assert rules == [MinedRule(("path:free", "path:pills"), 20, 1.0)]


def test_long_url_with_conflicting_labels_yields_no_rules(spark):
    long_url = "http://site.test/" + "/".join(f"w{n}" for n in range(20_000))
    assert (
        mine_rules(make_examples(spark, [(long_url, True), (long_url, False)] * 5))
        == []
    )


def test_no_rules_are_mined_without_blocked_examples(spark):
    assert mine_rules(make_examples(spark, [("http://a/b", False)])) == []
    assert mine_rules(make_examples(spark, [])) == []
    assert collect_rows(judged(spark, [], [])) == []
