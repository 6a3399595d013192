"""Test URL verdicts against a brute-force evaluation of every rule on every URL."""

import random
import re
from itertools import product

from chartrhyme.llm.jobs import SITE_RULES
from chartrhyme.llm.urls import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpora import sort_nulls_first, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", list(rows))
    )


def make_site_rules(spark, rules=SITE_RULES):
    return compile_site_rules(
        create_df(spark, "verdict string, host string, path string", rules)
    )


def make_pattern_rules(spark, blocked, allowed=()):
    rows = [*(("block", p) for p in blocked), *(("allow", p) for p in allowed)]
    return compile_pattern_rules(
        create_df(spark, "verdict string, pattern string", rows)
    )


def brute_force_site_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in SITE_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def matches_pattern(pattern, target):
    start_anchor = (
        r"\A([^/?#]*\.)?" if pattern[:2] == "||" else r"\A" * (pattern[0] == "|")
    )
    body = (
        re.escape(pattern.strip("|"))
        .replace(r"\*", ".*")
        .replace(r"\^", r"([^\w.%-]|\Z)")
    )
    return (
        re.search(start_anchor + body + r"\Z" * (pattern[-1] == "|"), target, re.I)
        is not None
    )


def test_site_rules_match_brute_force(spark):
    hosts = [
        "net",
        "a.NET",
        "planet",
        "example.net",
        "M.Example.Net",
        "myexample.net",
        "É.org",
    ]
    hosts += [
        "example.com",
        "example.net:80",
        "u@example.com",
        ".org",
        "net.",
        "",
        "a\n.net",
    ]
    paths = ["", "/", "/en", "/en/", "/EN/x", "/de/1?q#f", "/fr/\n"]
    paths += ["?x.net/", "#/fr/", "/a.org/fr/"]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.net/en/",
        "x/y://a.net/z://b",
        "http://a.org/fr/" + "x/" * 50_000,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, "ftp://a.net/")]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, rows), make_site_rules(spark)
    ).drop("pattern")
    assert collect_sorted_rows(verdicts_df) == sort_nulls_first(
        (i, *brute_force_site_verdict(url)) for i, url in rows
    )


def test_indexed_pattern_matching_matches_brute_force(spark):
    rng = random.Random(1)
    words = ["ad", "ads", "Bad", "x", "shop", "1"]

    def join_random_words(separators, num_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(num_words)
        )

    prefixes = ["", "", "||", "|", "/"]
    suffixes = ["", "", "|", "x"]
    blocked = {
        rng.choice(prefixes) + join_random_words("./*^-", 3) + rng.choice(suffixes)
        for _ in range(150)
    }
    targets = [
        join_random_words(["."] * 3 + ["/", "/", "-", ""], 6) for _ in range(600)
    ]
    pages_df = create_pages_df(
        spark, enumerate(f"http://{target}" for target in targets)
    )
    longest_matches = [
        max(
            (p for p in blocked if matches_pattern(p, target)),
            key=lambda p: (len(p), p),
            default=None,
        )
        for target in targets
    ]
    verdicts_df = apply_url_rules(pages_df, make_pattern_rules(spark, blocked))
    assert collect_sorted_rows(verdicts_df, "page_id", "pattern") == list(
        enumerate(longest_matches)
    )
    assert 100 < longest_matches.count(None) < 500


def test_rule_is_indexed_by_its_rarest_required_token(spark):
    urls = ["http://shop.com/banner/", "http://shop.com/", "http://a.com/"]
    pages_df = create_pages_df(spark, enumerate(urls))
    index_df = index_rules(
        pages_df,
        make_pattern_rules(spark, ["||shop.com/banner/", "||shop.com/bann*", "anner"]),
    )
    expected = [
        ("anner", ""),
        ("||shop.com/bann*", "shop"),
        ("||shop.com/banner/", "banner"),
    ]
    assert collect_sorted_rows(index_df, "rule", "token") == expected


def test_site_rules_and_allow_patterns_take_precedence_over_block_patterns(spark):
    urls = [
        "http://ads.org/fr/",
        "http://ads.org/de/",
        "http://ads.org/about",
        "http://loads.org/",
    ]
    rules_df = make_site_rules(spark).union(
        make_pattern_rules(spark, ["||ads.org^", None, ""], allowed=["/about|"])
    )
    verdicts = collect_sorted_rows(
        apply_url_rules(create_pages_df(spark, enumerate(urls)), rules_df),
        "page_id",
        "verdict",
    )
    assert verdicts == list(enumerate(["allow", "block", "allow", "allow"]))


def test_empty_tables(spark):
    assert (
        apply_url_rules(create_pages_df(spark, []), make_site_rules(spark)).count() == 0
    )
    verdicts_df = apply_url_rules(
        create_pages_df(spark, [(1, "http://a.net/")]), make_site_rules(spark, [])
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("allow",)]
