"""URL filtering with many pattern rules.

Running every rule's regular expression on every URL does not scale. Each rule
is therefore indexed by one literal token that its matches must contain, the one
that is rarest among the URLs. A URL's tokens fetch its candidate rules, and
only those run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.line_dedup import fold_ascii

#: Letters, digits and all non-ASCII characters; capital A-Z are folded before.
_TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression on host and path, ``tokens`` are whole
    tokens of every match (without any, it is tried on every URL), and of the matching rules the highest ``rank`` decides."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int
    listed: bool = True


def site_rule(rule: str, verdict: str) -> Rule:
    """A rule such as ``example.org/en/``: the host with all its subdomains, and
    every path that starts like the rule's. Longer rules decide over shorter ones."""
    host, slash, path = rule.partition("/")
    whole = re.findall(_TOKEN, host) + re.findall(_TOKEN + r"(?=[\x00-\x2F\x3A-\x60\x7B-\x7F])", path.translate(_CAPITALS))
    return Rule(rule, r"^(?:[^/]*\.)?" + re.escape(host + slash + path), tuple(whole), verdict, 1000 + len(rule))


def word_rule(word: str) -> Rule:
    """Block hosts with this word between dots or hyphens, unless a site rule decides."""
    return Rule(word, rf"^(?:[^/]*[.-])?{re.escape(word)}(?=[.\-/:]|$)", tuple(re.findall(_TOKEN, word)), "block", 1, False)


#: Sites with a fixed verdict.
SITES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)
#: Words in host names that mark spam and adult sites.
WORDS = tuple(map(word_rule, (
    "spam", "pills", "casino", "viagra", "porn", "xxx", "betting", "payday", "escort", "replica", "warez", "torrent")))


def _rules(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [F.struct(
        F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.tokens or ("",))).alias("tokens"),
        F.lit(r.verdict).alias("verdict"), F.lit(r.rank).alias("rank"), F.lit(r.listed).alias("listed")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _tokens(target: Column) -> Column:
    """The tokens of a URL, and an empty one for rules that have none."""
    return F.array_union(F.array(F.lit("")), F.regexp_extract_all(fold_ascii(target), F.lit(f"({_TOKEN})")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITES + WORDS) -> DataFrame:
    """One row per page: ``page_id, url, host, path, rule, verdict, matched``.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; the path reaches up to ``?`` or ``#``. Both are empty
    for a null URL or one without ``://``. ``rule`` names the site rule that
    decided, else it is null; ``matched`` names any rule that did. A URL that no
    rule matches is allowed. Repeated pages keep one row each, and an empty table gives
    an empty result. Other columns are not returned.
    """
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring(F.col("url"), start + 3, F.char_length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    urls = pages.select(
        "page_id", "url", F.monotonically_increasing_id().alias("row"),
        fold_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    tokens = urls.withColumn("token", F.explode(_tokens(F.concat("host", "path"))))
    candidates = F.broadcast(_index(tokens, _rules(pages.sparkSession, rules)))
    best = F.max(F.when(
        F.rlike(F.concat("host", "path"), F.col("pattern")),
        F.struct("rank", "name", "verdict", "listed"))).alias("best")
    return (
        tokens.join(candidates, "token", "left")
        .groupBy("row", "page_id", "url", "host", "path").agg(best)
        .select("page_id", "url", "host", "path",
                F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
                F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                F.col("best.name").alias("matched"))
    )


def _index(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule under its token that is rarest among the URLs."""
    wanted = rules.select("name", F.explode("tokens").alias("token"))
    uses = tokens.join(F.broadcast(wanted.select("token").distinct()), "token", "left_semi").groupBy("token").agg(
        F.count("*").alias("uses"))
    rarest = wanted.join(uses, "token", "left").groupBy("name").agg(
        F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token"))
    return rules.drop("tokens").join(rarest, "name")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "matched")
