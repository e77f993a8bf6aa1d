"""Allowing and blocking urls by rules for hosts and paths.

A rule names a host and the beginning of a path; it holds for that host, all
its subdomains, and every path that begins so.  Each url is expanded into the
endings of its host, each with every folder that leads to its path.  These
expressions and the rules' own meet in an equi-join on short hash prefixes.
Full digests and the rest of the rule's path then confirm a match, and the
longest rule decides.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules up to this many, and this many characters, are sent to where the urls
# are; more are shuffled.
BROADCAST_RULES = 100_000
BROADCAST_CHARS = 20_000_000
# Parts into which the urls of one hash prefix are dealt when rules are shuffled.
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host and path of a url: what follows the first "://", up to a query or fragment.
_PARTS = r"://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _digest(ending: Column, folder: Column) -> Column:
    return F.sha2(F.concat(ending, F.lit("\n"), folder), 256)


def _prefix(digest: str) -> Column:
    return F.substring(digest, 1, 8)


def indexed_rules(rules: DataFrame) -> DataFrame:
    """Rules ``(host, path, verdict)`` with the digest to find them by and their rank.

    A rank is the rule's length, then its host's, then whether it blocks, in
    one number: the highest of those that match decides.  Hosts are compared
    with A-Z lower-cased.  Rows without host, path or one of the verdicts
    ``allow`` and ``block`` are no rules.
    """
    folder = F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)
    rank = F.shiftleft(F.length("rule_host").cast("long") + F.length("rule_path"), 32)
    rank += 2 * F.length("rule_host") + (F.col("verdict") == "block").cast("int")
    return (
        rules.filter(F.col("verdict").isin("allow", "block"))
        .select(_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .dropna()
        .distinct()
        .select(
            "rule_path",
            rank.alias("rank"),
            _digest(F.col("rule_host"), folder).alias("rule_digest"),
            F.size(F.split("rule_host", r"\.")).alias("names"),
            (F.size(F.split(folder, "/")) - 1).alias("folders"),
        )
        .withColumn("prefix", _prefix("rule_digest"))
    )


def expressions(names: int, folders: int) -> Column:
    """Digests of the endings of ``host`` with the folders of ``path``.

    Endings have up to ``names`` names and folders lie up to ``folders`` deep:
    no rule that goes further can be left out.
    """
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size("host_names"), F.lit(names))),
        lambda n: F.array_join(F.slice("host_names", -n, n), "."),
    )
    leading = F.transform(
        F.sequence(F.lit(0), F.least(F.size("path_steps") - 1, F.lit(folders))),
        lambda n: F.array_join(F.concat(F.slice("path_steps", 1, n), F.array(F.lit(""))), "/"),
    )
    return F.flatten(F.transform(endings, lambda e: F.transform(leading, lambda f: _digest(e, f))))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``host`` is in lower case; host and path are empty for a url that is NULL or
    has no ``://``.  Where no rule matches, ``rule`` is NULL and the verdict is
    ``default``.  A row that stands in the table several times is returned as often.
    """
    known = indexed_rules(rules)
    bound = known.agg(
        F.count("*").alias("rules"), F.sum(F.length("rule_path")).alias("chars"), F.max("names").alias("names"), F.max("folders").alias("folders")
    ).first()
    small = bound["rules"] <= BROADCAST_RULES and (bound["chars"] or 0) <= BROADCAST_CHARS

    url = F.coalesce(F.col(url_col), F.lit(""))
    split = pages.select(
        F.col(id_col).alias("page_id"),
        _lower(F.regexp_extract(url, _PARTS, 1)).alias("host"),
        F.regexp_extract(url, _PARTS, 2).alias("path"),
        # Equal rows are put together within a part of the table only, so that none gathers them all.
        F.spark_partition_id().alias("part"),
    )
    # One more entry that no rule has counts the row itself.
    itself = F.concat(F.lit("-"), F.crc32(F.concat("host", "path")).cast("string"))
    found = (
        split.withColumn("host_names", F.split("host", r"\."))
        .withColumn("path_steps", F.split("path", "/"))
        .withColumn("digest", F.explode(F.array_append(expressions(bound["names"] or 1, bound["folders"] or 0), itself)))
        .select("page_id", "host", "path", "part", "digest", _prefix("digest").alias("prefix"))
    )
    known = known.select("prefix", "rule_digest", "rule_path", "rank")
    if small:
        met = found.join(F.broadcast(known), "prefix", "left")
    else:
        salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
        salted = found.withColumn("salt", F.pmod(F.xxhash64("page_id", "part"), F.lit(SALTS)).cast("int"))
        met = salted.join(known.withColumn("salt", F.explode(salts)), ["prefix", "salt"], "left")
    confirmed = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    best = met.groupBy("page_id", "host", "path", "part").agg(
        F.max(F.when(confirmed, F.col("rank"))).alias("rank"), F.count_if(F.col("digest").startswith("-")).alias("copies")
    )
    length, host_length = F.shiftright("rank", 32).cast("int"), F.shiftright(F.col("rank").bitwiseAND(0xFFFFFFFF), 1).cast("int")
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "page_id",
        "host",
        "path",
        F.concat(F.right("host", host_length), F.left("path", length - host_length)).alias("rule"),
        F.when(F.col("rank").isNull(), F.lit(default)).when(F.col("rank") % 2 == 1, "block").otherwise("allow").alias("verdict"),
    )
