"""URL filtering with rules that are indexed by their rarest literal token.

Each rule is compiled to a regular expression and the tokens that any matching URL must contain.
It is indexed by the token that occurs in the fewest URLs of the corpus. Joining on a URL's tokens
then yields a few candidate rules, and only their regexes are evaluated. Rules are a DataFrame, so
rule lists can be any size.

The host is what follows the first `://` up to `/`, `?`, `#` or the end, with A to Z lower-cased.
The path runs from there to `?`, `#` or the end. A null URL, or one without `://`, has neither,
matches no rule and is allowed. Null and empty rules match nothing. Duplicate pages get the same
verdict.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    nvl,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    translate,
    when,
)

from chartrhyme.llm.corpus import broadcast_if_small, store
from chartrhyme.operators.skew import lookup_join

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# A rule token is only indexable between literal separators or anchors, never next to a wildcard.
_DELIMITED_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
# Added to every URL as the fallback index key for rules with no indexable token.
_CATCH_ALL_TOKEN = ""
_SUBDOMAINS = r"(?:[^/?#]*?\.)??"
_SEPARATOR = r"(?:[^\w.%-]|\z)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


def _compile_rules(
    rules: DataFrame, rule: Column, is_site: bool, regex: Column, token_source: Column
) -> DataFrame:
    tokens = regexp_extract_all(
        _ascii_lower(token_source), lit(_DELIMITED_TOKEN_PATTERN), 0
    )
    return rules.select(
        rule.alias("rule"),
        "verdict",
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        array_append(tokens, _CATCH_ALL_TOKEN).alias("tokens"),
    ).filter("rule != '' AND verdict IS NOT NULL")


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of `verdict`, `host` and `path`.

    A site rule matches its host and all subdomains if the URL's path starts with the rule's path.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = _concat_parts(
        rf"\A{_SUBDOMAINS}", _escape_regex(host), r"(?=[/?#]|\z)", _escape_regex(path)
    )
    return _compile_rules(
        rules,
        _concat_parts(host, path),
        True,
        regex,
        _concat_parts(".", host, "/", path),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile Adblock-style rules from rows of `verdict` and `pattern`.

    Patterns match case-insensitively anywhere after `://`. `*` matches any text and `^` a
    separator or the end. A leading `||` anchors the pattern to the host or a parent domain, and
    `|` anchors it to the start or the end.
    """
    pattern = col("pattern")
    body = _escape_regex(regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    body = replace(body, lit(r"\^"), lit(_SEPARATOR))
    # The first match of each segment is sufficient, so use atomic groups to prevent backtracking.
    body = replace(body, lit(r"\*"), lit(")(?>.*?"))
    prefix = when(pattern.startswith("||"), _SUBDOMAINS).when(
        pattern.startswith("|"), ""
    )
    suffix = when(pattern.endswith("|"), r"\z)").otherwise(")")
    regex = _concat_parts(r"(?is)\A(?>", prefix.otherwise(".*?"), body, suffix)
    return _compile_rules(rules, pattern, False, regex, pattern)


def _parse_url() -> Column:
    """Parse `url` into `host`, `path` and `target` (host, path, query and fragment)."""
    url = coalesce("url", lit(""))
    host, path, rest = (regexp_extract(url, _URL_PARTS_PATTERN, i) for i in (1, 2, 3))
    target = _concat_parts(_ascii_lower(host), path, rest).alias("target")
    return inline(
        array(struct(_ascii_lower(host).alias("host"), path.alias("path"), target))
    )


def _tokenize_urls(urls: DataFrame) -> DataFrame:
    tokens = array_distinct(
        regexp_extract_all(_ascii_lower(col("target")), lit(_TOKEN_PATTERN), 0)
    )
    token = explode(array_append(tokens, _CATCH_ALL_TOKEN)).alias("token")
    return urls.filter("target != ''").select("target", token)


def index_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each compiled rule by its `token` that occurs in the fewest page URLs."""
    candidates = store(rules.withColumn("token", explode("tokens")).drop("tokens"))
    rule_tokens = broadcast_if_small(
        store(candidates.select("token").distinct()), 32 + length("token")
    )
    url_tokens = _tokenize_urls(pages.select(_parse_url())).join(
        rule_tokens, "token", "left_semi"
    )
    sort_key = struct(nvl("count", lit(0)), -length("token"), "token")
    with_counts = lookup_join(
        candidates, url_tokens.groupBy("token").count(), ["token"], "left"
    )
    rarest_token = F.min(sort_key)["token"].alias("token")
    return store(
        with_counts.groupBy("rule", "verdict", "is_site", "regex").agg(rarest_token)
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's `host`, `path`, `verdict`, and the deciding `rule` or `pattern`, if any.

    `rules` is any union of `compile_site_rules` and `compile_pattern_rules` output. Site rules take
    precedence over patterns, longest first. Among patterns, and among site rules of equal length,
    allow overrides block. Remaining ties go to the longer pattern, then to the one that sorts last.
    """
    index = broadcast_if_small(
        index_rules(pages, rules), 64 + 3 * octet_length("regex")
    )
    urls = pages.select("page_id", _parse_url())
    matches = _tokenize_urls(urls).join(index, "token").filter(rlike("target", "regex"))

    rule_length = length("rule")
    is_allow = col("verdict") == "allow"
    site_rule_length = when(col("is_site"), rule_length)
    precedence = struct(
        "is_site", site_rule_length, is_allow, rule_length, "rule", "verdict"
    )
    best_matches = matches.groupBy("target").agg(F.max(precedence).alias("winner"))
    return lookup_join(urls, best_matches, ["target"], "left").selectExpr(
        "page_id",
        "host",
        "path",
        "IF(winner.is_site, winner.rule, NULL) AS rule",
        "nvl(winner.verdict, 'allow') AS verdict",
        "IF(winner.is_site, NULL, winner.rule) AS pattern",
    )
