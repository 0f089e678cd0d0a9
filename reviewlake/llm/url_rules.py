"""Allow and block pages by their url.

Path rules name a host and a path and hold for the host, its subdomains and
everything below the path; the longest fitting rule decides. Urls without one
are judged by pattern rules. Each pattern rule lists whole words that all its matches
contain, and is indexed by the one that is rarest among the urls at hand. The
words of a url fetch the few rules that could match, and only those run their
regular expression, so the cost doesn't grow with the number of rules.

The host is what follows the first ``://``, with A to Z in lower case. A null
url, or one without ``://``, has an empty host and path; no path rule fits it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PatternRule(NamedTuple):
    name: str
    words: tuple[str, ...]
    pattern: str


#: (verdict, host/path)
PATH_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Urls that match one of these are blocked, unless a path rule decides. Words are in lower case.
PATTERN_RULES = (
    PatternRule("link farm", ("spam", "farm"), r"://([^/?#]*\.)?spam-farm\."),
    PatternRule("gambling", ("casino",), r"\bcasino\b"),
    PatternRule("betting", ("free", "bets"), r"\bfree-bets\b"),
    PatternRule("adult", ("adult", "x"), r"\badult-x\b"),
    PatternRule("tracker", ("ads", "track"), r"://([^/?#]*\.)?ads-track\."),
    PatternRule("adult video", ("porn",), r"\bporn\b"),
    PatternRule("pills", ("cheap", "pills"), r"\bcheap[-_]pills\b"),
    PatternRule("loans", ("payday",), r"\bpayday[-_]loans?\b"),
    PatternRule("cracked software", ("keygen",), r"\bkeygen\b"),
    PatternRule("login page", ("wp", "login"), r"/wp-login\.php"),
    PatternRule("cart", ("add", "to", "cart"), r"[?&/]add[-_]to[-_]cart\b"),
    PatternRule("session id", ("phpsessid",), r"[?&]phpsessid="),
)
WORD = re.compile("[a-z0-9]+")


def rule_index(urls: DataFrame, rules: tuple[PatternRule, ...]) -> dict[str, list[PatternRule]]:
    """Rules by the one of their words that the fewest urls have; at a tie, by the first of those."""
    wanted = sorted({w for r in rules for w in r.words})
    words = F.array_intersect(F.split(F.lower("url"), "[^a-z0-9]+"), F.array(*map(F.lit, wanted)))
    counts = dict(urls.select(F.explode(words).alias("w")).groupBy("w").count().collect()) if wanted else {}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words, key=lambda w: counts.get(w, 0))].append(rule)
    return dict(index)


def first_match(url: str, index: dict[str, list[PatternRule]]) -> str | None:
    """The name of a rule that matches the url, the first by name."""
    url = url.lower()
    candidates = {r for w in set(WORD.findall(url)) for r in index.get(w, ())}
    return min((r.name for r in candidates if re.search(r.pattern, url)), default=None)


def _path_rule(rules: tuple[tuple[str, str], ...]) -> F.Column:
    """The longest path rule that fits host and path, as (size, rule, verdict); else null."""
    found = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(slash + path)
        )
        parts = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found.append(F.when(fits, parts))
    return F.array_max(F.array(*found))


def judged(
    pages: DataFrame,
    path_rules: tuple[tuple[str, str], ...] = PATH_RULES,
    pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) of every url; ``pattern`` names the matching pattern rule."""
    urls = pages.select("page_id", "url")
    index = rule_index(urls, pattern_rules)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [first_match(url or "", index) for url in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string())], ["page_id", "url", "pattern"])

    kind = urls.schema["page_id"].dataType.simpleString()
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        urls.mapInArrow(match, f"page_id {kind}, url string, pattern string")
        .withColumn("after", after)
        .withColumn("host", F.translate(F.regexp_extract("after", "^[^/?#]*", 0), capitals, capitals.lower()))
        .withColumn("path", F.regexp_extract("after", "^[^/?#]*([^?#]*)", 1))
        .withColumn("fit", _path_rule(path_rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce("fit.verdict", F.when(F.col("pattern").isNull(), "allow").otherwise("block")).alias("verdict"),
            "pattern",
        )
    )
