"""Tests for site rules and mined token rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tenderlake.llm.queries import SITE_RULES
from tenderlake.llm.urls import (
    ALLOW,
    BLOCK,
    InvertedIndex,
    TokenRule,
    classify_urls,
    mine_token_rules,
)
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df, values

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"


def test_longest_matching_site_rule_applies_including_edge_cases(spark):
    cases = {
        "https://Blog.EXAMPLE.com/en/A?x=/#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/"),
        "://É.planet/fr/": ("É.planet", "/fr/", None),
        f"http://net/{'a/' * 50_000}": ("net", f"/{'a/' * 50_000}", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    rows = [(None, None), (None, None), *enumerate(cases)]
    result_df = classify_urls(
        with_conflicting_columns(create_df(PAGES, rows)), SITE_RULES, []
    )
    assert values(result_df) == [
        (page_id, *cases[url], verdicts.get(cases[url][2], ALLOW), None)
        for page_id, url in rows
    ]


def test_mining_keeps_shortest_rules_meeting_support_and_confidence(spark):
    sites = {
        "free-bets.test": [BLOCK] * 20,
        "free-maps.test": [ALLOW] * 10,
        "bets-study.test": [ALLOW] * 6 + [BLOCK] * 2,
        "rare.test": [BLOCK] * 4,
    }
    verdicts = [(host, verdict) for host, labels in sites.items() for verdict in labels]
    rows = [
        (f"http://{host}/{n}", verdict) for n, (host, verdict) in enumerate(verdicts)
    ]
    rows += [rows[-1]] * 50 + [(None, BLOCK), ("http://free-maps.test/", None)]
    assert mine_token_rules(create_df(LABELLED, rows)) == [
        TokenRule(("host:bets", "host:free"), BLOCK, 1.0, 20),
        TokenRule(("host:maps",), ALLOW, 1.0, 10),
    ]


def test_mining_finds_tokens_after_long_shared_prefix(spark):
    prefix = "http://site.test/" + "/".join(f"part{n}" for n in range(40))
    rows = [
        (f"{prefix}/{verdict}ed/{n}", verdict)
        for n in range(6)
        for verdict in (ALLOW, BLOCK)
    ]
    rules = mine_token_rules(create_df(LABELLED, rows))
    assert [rule[:2] for rule in rules] == [
        (("path:allowed",), ALLOW),
        (("path:blocked",), BLOCK),
    ]


def test_mined_rules_match_brute_force_including_long_urls(spark):
    rng = random.Random(3)
    words = [f"w{i:02}" for i in range(22)]
    paths = {
        tuple(sorted(rng.sample(words, rng.choice([3, 6, 17])))) for _ in range(60)
    }
    paths = [(*path, "w99") if "w21" in path else path for path in sorted(paths)]
    verdicts = [BLOCK if {"w00", "w21"} <= set(path) else ALLOW for path in paths]

    def get_itemsets(tokens):
        return [itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)]

    url_itemsets = [get_itemsets([f"path:{word}" for word in path]) for path in paths]
    counts = Counter(
        (itemset, verdict)
        for itemsets, verdict in zip(url_itemsets, verdicts)
        for itemset in itemsets
    )
    rules = {
        itemset: TokenRule(itemset, verdict, count / total, count)
        for (itemset, verdict), count in counts.items()
        if count >= 5
        and count / (total := counts[itemset, ALLOW] + counts[itemset, BLOCK]) >= 0.95
    }
    expected = [
        rule
        for itemset, rule in rules.items()
        if all(
            rules[subset][2] < rule[2]
            for subset in {*get_itemsets(itemset)} - {itemset} & rules.keys()
        )
    ]
    rows = [
        (f"http:///{'/'.join(path)}", verdict) for path, verdict in zip(paths, verdicts)
    ]
    mined = mine_token_rules(create_df(LABELLED, rows), candidates_at_once=700)
    assert sorted(mined) == sorted(expected)
    assert {("path:w00", "path:w21"), ("path:w00", "path:w99")} <= {
        rule.tokens for rule in mined
    }


def test_mined_rules_apply_in_order_only_when_no_site_rule_matches(spark):
    rules = [
        TokenRule(("path:help",), ALLOW, 1.0, 9),
        TokenRule(("host:bets", "host:free"), BLOCK, 0.96, 50),
    ]
    urls = [
        "bets.free.test/",
        "free-bets.com/",
        "free-bets.test/help",
        "free.test/bets",
    ]
    pages_df = create_df(PAGES, [(n, f"http://{url}") for n, url in enumerate(urls)])
    assert values(
        classify_urls(pages_df, SITE_RULES, rules), "page_id", "verdict", "token_rule"
    ) == [
        (0, BLOCK, "host:bets & host:free"),
        (1, ALLOW, None),
        (2, ALLOW, "path:help"),
        (3, ALLOW, None),
    ]


def test_inverted_index_returns_only_fully_matched_rules():
    index = InvertedIndex([("a",), ("a", "b"), ("b", "c"), ("a", "b", "d")])
    assert sorted(index.matches(["d", "b", "a", "z"])) == [0, 1, 3]


def test_empty_input(spark):
    assert mine_token_rules(create_df(LABELLED, [])) == []
    assert classify_urls(create_df(PAGES, []), [], []).isEmpty()
