"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule is a regular expression over ``host/path`` with the literal tokens that
every URL it fits must contain. Each rule is filed under the one of its tokens
that the fewest URLs have, so a URL's tokens fetch only a few candidate rules
and only their expressions are run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r"[^\W_]+")

VERDICT = T.StructType([T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType()),
                        T.StructField("pattern", T.StringType())])


@dataclass(frozen=True)
class Rule:
    """``weight`` decides between fitting rules: the greatest wins, then the name."""

    name: str
    allow: bool
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(host: str, path: str, allow: bool) -> Rule:
    """Fits a host and its subdomains where the URL's path starts with ``path``.

    The path's last piece may go on in the URL, so it is no token of the rule."""
    tokens = _TOKEN.findall(host) + _TOKEN.findall(path)[:None if re.search(r"[\W_]$", path) else -1]
    return Rule(host + path, allow, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens), len(host + path))


def word_rule(word: str) -> Rule:
    """Blocks hosts that have ``word`` as a whole word, in any label but the last."""
    return Rule(word, False, rf"^(?:[^/]*[^a-z0-9/])?{re.escape(word)}[^a-z0-9/]", (word,), 0)


#: Words in the host names of advertising, gambling, adult and pill shops.
HOST_WORDS = ("ads", "adult", "bets", "betting", "casino", "escort", "gambling", "lottery", "payday",
              "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, A-Z lower-cased; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(address, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))


def index_rules(addresses: DataFrame, column: str, rules: list[Rule]) -> dict[str, list[Rule]]:
    """Each rule under its rarest token, counted over all addresses."""
    wanted = F.array(*[F.lit(t) for t in sorted({t for r in rules for t in r.tokens})])
    seen = addresses.select(F.explode(F.array_intersect(_tokens(F.col(column)), wanted)).alias("token"))
    count = dict(seen.groupBy("token").count().collect())  # a row for each token of the rules at most
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (count.get(t, 0), t)), []).append(rule)
    return index


def judge(docs: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """Every row with the ``host``, ``path``, ``rule`` and ``verdict`` of its URL.

    The fitting site rule of greatest length decides; ``rule`` names it. Without
    one the URL is blocked if any word rule fits, which ``pattern`` names, and
    allowed otherwise. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Only these five columns of the result may clash with
    others of ``docs``; they replace them.
    """
    parts = docs.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    address = parts.select(F.concat("host", "path").alias("address"))
    index = docs.sparkSession.sparkContext.broadcast(index_rules(address, "address", rules))

    @F.arrow_udf(VERDICT)
    def verdict(addresses: pa.Array) -> pa.Array:
        out = []
        for text in addresses.to_pylist():
            fits = [r for token in set(_TOKEN.findall(text)) for r in index.value.get(token, ())
                    if re.search(r.pattern, text)]
            best = max(fits, key=lambda r: (r.weight, r.name), default=None)
            out.append({"rule": best.name if best and best.weight else None,
                        "verdict": "allow" if best is None or best.allow else "block",
                        "pattern": best.name if best and not best.weight else None})
        return pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string()), ("pattern", pa.string())]))

    judged = parts.withColumn("verdict", verdict(F.concat("host", "path")))
    return judged.withColumns({"rule": F.col("verdict.rule"), "pattern": F.col("verdict.pattern"),
                               "verdict": F.col("verdict.verdict")})
