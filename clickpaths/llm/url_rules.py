"""Filtering web pages by their address.

A rule is a regular expression for host and path. Lists of rules are long and most
fit few addresses, so each rule is filed under one token that every address it fits
must hold, the one that is rarest in the pages at hand. An address is only tried
against the rules filed under its own tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.exact_copies import lower_ascii
from clickpaths.llm.frames import arrow_schema

TOKEN = "[a-z0-9]+"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# A longer list of rules takes one more pass over the addresses that no rule has fitted yet.
RULES_PER_PASS = 200_000

# Words that mark a host or path as spam, gambling or adult content.
UNWANTED_WORDS = """adult betting bet777 cams casino casinos escort escorts gambling hentai jackpot milf nude nudes payday pills poker
    porn porno sex slots spam viagra warez webcam xxx""".split()


@dataclass(frozen=True)
class UrlRule:
    """What to do with addresses whose host and path, joined, fit `pattern`. Each of
    them holds all of `tokens` as whole lower-case words. Of several fitting rules the
    one with the largest `weight` decides, then the first by name."""
    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host and its subdomains, and there for paths with a given
    beginning: "example.com/news/". The longest one that fits decides."""
    host, slash, path = site.partition("/")
    pattern = rf"(?:[^/]*\.)?{re.escape(host)}" + (re.escape(slash + path) if slash else r"(?:/|\Z)")
    # A word at the very end of the path may go on in the address.
    whole = re.findall(TOKEN + "(?![a-z0-9])" + ("(?!$)" if path else ""), site.lower())
    return UrlRule(site, verdict, pattern, tuple(whole), len(site))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for all addresses with a word (letters and digits) in host or path. Any
    site rule outranks it."""
    return UrlRule(f"word {word}", verdict, rf"(?is:.*(?<![a-z0-9]){word}(?![a-z0-9]))", (word.lower(),), 0)


def file_rules(addresses: DataFrame, rules: list[UrlRule]) -> dict[str, list[UrlRule]]:
    """The rules by the rarest of their tokens, best rules first. Rules without tokens
    are filed under the empty one. Only tokens of rules are counted, in all addresses."""
    tokens = sorted({token for rule in rules for token in rule.tokens})
    seen = {}
    if tokens:
        wanted = addresses.sparkSession.createDataFrame([(token,) for token in tokens], "token string")
        found = F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0))
        counts = addresses.select(F.explode(F.array_distinct(found)).alias("token")).join(F.broadcast(wanted), "token")
        seen = dict(counts.groupBy("token").count().collect())
    filed: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (seen.get(token, 0), token), default="")
        filed.setdefault(rarest, []).append(rule)
    return filed


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], otherwise: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: its id, `host` (A-Z in lower case), `path`, `rule` (the name of
    the deciding rule, or null) and `verdict` (that rule's, or `otherwise`).

    The host begins after the first "://" and ends before "/", "?" or "#"; the path
    ends before "?" or "#". A null, empty or relative url has neither. Repeated rows
    each get their own row, an empty table gives an empty one, and other columns are
    not read."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    part = lambda number: F.regexp_extract(url, ADDRESS, number)
    addresses = pages.select(F.col(id_column), lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    judged = addresses.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    ranked = sorted(rules, key=lambda rule: (-rule.weight, rule.name))
    for first in range(0, len(ranked), RULES_PER_PASS):
        judged = apply_rules(judged, file_rules(addresses, ranked[first:first + RULES_PER_PASS]))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def apply_rules(judged: DataFrame, filed: dict[str, list[UrlRule]]) -> DataFrame:
    """Fills in `rule` and `verdict` where both are still null and a rule fits."""
    schema = arrow_schema(judged.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled: dict[str, re.Pattern] = {}

        def fits(rule: UrlRule, address: str) -> bool:
            if rule.pattern not in compiled:
                compiled[rule.pattern] = re.compile(rule.pattern)
            return compiled[rule.pattern].match(address) is not None

        def judge(host: str, path: str, name: str | None, verdict: str | None) -> tuple[str | None, str | None]:
            if name is not None:
                return name, verdict
            address = host + path
            tokens = {"", *re.findall(TOKEN, address.lower())}
            fitting = [rule for token in tokens for rule in filed.get(token, ()) if fits(rule, address)]
            best = min(fitting, key=lambda rule: (-rule.weight, rule.name), default=None)
            return (best.name, best.verdict) if best else (None, None)

        for batch in batches:
            found = [judge(*row) for row in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)]
            columns = [pa.array(values, pa.string()) for values in zip(*found, strict=True)] if found else batch.columns[3:]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], schema=schema)

    return judged.mapInArrow(run, judged.schema)
