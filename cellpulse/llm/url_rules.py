"""Block and allow rules for page addresses, looked up by their rarest literal token.

Every rule is a regular expression together with the literal tokens that any
address it fits must contain.  The addresses' own token counts say which of a
rule's tokens is rarest; the rule is filed under that one.  The tokens of an
address then fetch the few rules that may fit, and only their expressions run.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import BROADCAST_ROWS
from cellpulse.plans.tables import read_table

# Sites and paths with their verdict, longest first when several fit.
SITE_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]
# Words that, standing alone in a host name, mark advertising, tracking, gambling,
# drug sales and link farms.
BLOCKED_HOST_WORDS = [
    "ads", "adserver", "banner", "bet", "bets", "betting", "casino", "escort", "lottery", "pills",
    "poker", "porn", "slots", "spam", "tracker", "viagra", "warez", "xxx",
]

TOKEN_BREAK = "[^0-9a-z]+"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: str) -> list[str]:
    return [t for t in re.split(TOKEN_BREAK, address) if t]


def site_rule(site: str, verdict: str) -> tuple[str, str, str, int, list[str]]:
    """A rule for a host, its subdomains and all paths that start as given.

    A last path part without a closing slash may go on in the address, so it
    can't serve as a whole token.
    """
    host, slash, path = site.partition("/")
    whole = _tokens(host.lower()) + _tokens(path.lower().rpartition("/")[0])
    return (site, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower() + slash + path)}", len(site), whole)


def host_word_rule(word: str) -> tuple[str, str, str, int, list[str]]:
    """A blocking rule for hosts that have the word between dots, hyphens or the ends."""
    return (word, "block", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", 0, [word])


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rules, "rule string, verdict string, pattern string, length int, tokens array<string>"
    )


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each distinct ``address``: ``address, rule, verdict, length``.

    ``addresses`` has a column ``address``, host and path together.  Rules without
    tokens never fit.
    """
    seen = addresses.select("address").where("address != ''").distinct()
    words = seen.select(
        "address",
        F.explode(F.array_distinct(F.split(F.lower("address"), TOKEN_BREAK))).alias("token"),
    )
    literals = rules.select("rule", F.explode("tokens").alias("token"))
    if rules.count() <= BROADCAST_ROWS:
        rules, literals = F.broadcast(rules), F.broadcast(literals)
    # Only the tokens that some rule has are counted.
    counts = words.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = (
        literals.join(counts, "token")
        .groupBy("rule")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"), F.count("*").alias("seen"))
        .join(rules, "rule")
        # A rule with a token that no address has fits nothing.
        .where(F.col("seen") == F.size("tokens"))
    )
    return (
        words.join(filed, "token")
        .where(F.regexp_like("address", F.col("pattern")))
        .select("address", "rule", "verdict", "length")
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """``id_column, host, path, rule, verdict`` of every row.

    The longest fitting site rule decides and is named in ``rule``.  Without one,
    ``rule`` is null and a fitting word rule (length 0) decides, or else
    ``otherwise``.  A null address, or one without ``://``, has an empty host and
    path and fits no rule.
    """
    parts = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
    address = F.concat("host", "path")
    best = (
        fitting_rules(parts.select(address.alias("address")), rules)
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "verdict", "length"), F.struct("length", "rule")).alias("best"))
    )
    return parts.join(best, address == F.col("address"), "left").select(
        id_column,
        "host",
        "path",
        F.when(F.col("best.length") > 0, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    rules = [site_rule(*r) for r in SITE_RULES] + [host_word_rule(w) for w in BLOCKED_HOST_WORDS]
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, rules))
