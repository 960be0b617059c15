"""Judge URLs by pattern rules that are looked up through their rarest literal token."""

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessella.llm.batches import column_function
from tessella.session import read_table

_TOKEN = re.compile(r"[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose host and path match ``pattern``.

    ``literals`` are tokens (runs of ASCII letters and digits) that every
    matching URL holds; a rule without any is tried on every URL.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]


def host_rule(verdict: str, rule: str) -> UrlRule:
    """A rule for a host with all of its subdomains and for paths that start alike, such as ``example.net/en/``."""
    host, slash, path = rule.partition("/")
    tail = re.sub(r"[A-Za-z0-9]+$", "", path)  # a token at the very end may go on in the URL
    return UrlRule(rule, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path) if slash else '(?:/|$)'}",
                   tuple(_TOKEN.findall(f"{host}/{tail}")))


DEFAULT_RULES = (host_rule("block", "net/"), host_rule("allow", "example.net/en/"),
                 host_rule("block", "example.com/de/"), host_rule("allow", "org/fr/"))


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    column = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    return F.translate(F.regexp_extract(column, parts, 1), _UPPER, _LOWER), F.regexp_extract(column, parts, 2)


def token_counts(address: Column, pages: DataFrame, wanted: set[str]) -> dict[str, int]:
    """In how many URLs each token of the rules occurs; at most one row per token is collected."""
    tokens = F.array_distinct(F.regexp_extract_all(address, F.lit(f"({_TOKEN.pattern})")))
    found = pages.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, sorted(wanted))))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    Of all rules that match, the one with the longest name decides, then the first
    by name; URLs without one get ``otherwise`` and a null rule.
    """
    host, path = url_parts(url)
    wanted = {token for rule in rules for token in rule.literals}
    counts = token_counts(F.concat(host, path), pages, wanted) if wanted else {}
    index: dict[str | None, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.literals, key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)

    def start():
        patterns = {rule: re.compile(rule.pattern) for rule in rules}

        def judge(address: str) -> dict:
            candidates = [r for token in {None, *_TOKEN.findall(address)} for r in index.get(token, ())]
            matching = [r for r in candidates if patterns[r].match(address)]
            best = min(matching, key=lambda r: (-len(r.name), r.name), default=None)
            return {"rule": best and best.name, "verdict": best.verdict if best else otherwise}

        kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        return lambda addresses: pa.array(map(judge, addresses.to_pylist()), kind)

    judged = column_function(start, "struct<rule:string,verdict:string>")(F.concat(host, path))
    return (pages.withColumns({"host": host, "path": path, "rule": judged})
            .withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the default rules on every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
