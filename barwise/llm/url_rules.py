"""Judge URLs by a list of pattern rules, without trying every rule on every URL.

A rule names a host, which stands for its subdomains too, and the start of a path;
``*`` stands for any characters. Each rule is indexed by one literal token, the one
that the fewest URLs hold. A URL looks up its own tokens there, and only the rules
found that way run as regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import lower_ascii
from barwise.session import scratch_path

TOKEN = "[A-Za-z0-9]+"
#: Runs of letters and digits that any matching URL holds as a whole token.
WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*]|$)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path of a URL without its query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _compiled(rules: DataFrame) -> DataFrame:
    """Rules with their host and path patterns as one regular expression, and their whole tokens."""
    cut = F.locate("/", "rule")
    host = lower_ascii(F.when(cut > 0, F.substring("rule", F.lit(1), cut - 1)).otherwise(F.col("rule")))
    path = F.when(cut > 0, F.substring("rule", cut, F.length("rule"))).otherwise(F.lit(""))
    plain = lambda text: F.replace(F.regexp_replace(text, r"([^\p{L}\p{N}*])", r"\\$1"), F.lit("*"), F.lit(".*"))
    host_plain = F.replace(plain(host), F.lit(".*"), F.lit("[^/]*"))
    # A host ends where the path begins; a path may go on, so its last token may too.
    literal = F.concat(F.lit("."), host, F.when(path == "", "/").otherwise(path))
    return (
        rules.where("rule is not null and verdict is not null")
        .select("rule", "verdict")
        .distinct()
        .select(
            "rule",
            "verdict",
            F.length(host).alias("host_length"),
            F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), host_plain, F.lit("(?=/|$)"), plain(path)).alias("pattern"),
            F.array_distinct(F.regexp_extract_all(literal, F.lit(WHOLE_TOKEN), 0)).alias("tokens"),
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has columns ``rule``, such as ``example.org/ads/`` or ``example.org/*/print``,
    and ``verdict``. Of the rules that fit a URL the longest decides, then the one with
    the longer host, then the larger verdict. Without one, ``rule`` is null and the
    verdict is ``default``. A null URL has an empty host and path. Rules without a rule
    or verdict are ignored, and so are other columns of ``pages``.
    """
    id_, url = F.col(f"`{id_col}`"), F.col(f"`{url_col}`")
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), id_.alias("id"), url_host(url).alias("host"), url_path(url).alias("path")
    )
    # Each URL also holds the empty token, which finds the rules without a literal one.
    held = F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), 0)
    tokens = urls.select("*", F.explode(F.array_distinct(F.array_append(held, ""))).alias("token"))

    # Stored, so that Spark knows the sizes and sends the rules to the URLs where they fit in memory.
    path = scratch_path(pages.sparkSession, "url-rules")
    _compiled(rules).select("*", F.explode_outer("tokens").alias("token")).drop("tokens").fillna("", ["token"]).write.parquet(f"{path}/literals")
    literals = pages.sparkSession.read.parquet(f"{path}/literals")
    wanted = literals.select("token").distinct()
    frequency = tokens.join(wanted, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    (
        literals.join(frequency, "token", "left")
        .groupBy("rule", "verdict", "host_length", "pattern")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token"))
        .write.parquet(f"{path}/index")
    )
    index = pages.sparkSession.read.parquet(f"{path}/index")

    rank = F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")
    decisive = F.max(F.when(F.regexp_like(F.concat("host", "path"), "pattern"), rank))
    judged = tokens.join(index, "token", "left").groupBy("row", "id", "host", "path").agg(decisive.alias("decisive"))
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("decisive.rule").alias("rule"),
        F.coalesce("decisive.verdict", F.lit(default)).alias("verdict"),
    )
