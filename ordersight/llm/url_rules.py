"""Judge URLs by allow and block rules on hosts and paths.

A rule holds for its host and all subdomains, where the path starts with the rule's; the
longest rule that fits decides.  Host labels are reversed, so ``example.com`` with the path
``/en/`` becomes the key ``com.example//en/``, and the rule covers exactly the keys that start
with its own: one interval in sorted order.  A URL is looked up under its host and each parent
domain.  Rules and lookups are range-partitioned and sorted by key together, and one sweep per
partition keeps a stack of the rules that are open at the current key, each nested in the one
below.  Ranges are cut anywhere, also inside the pages of one host or the rules of one domain.
The first row of each range brings the rules that were opened in an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize

#: In a row id, what stands above this bit is the partition.
_ROW_BITS = 33


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host, given as labels from the top level down, and a path.  No host holds a slash."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest rule open at each lookup of a sorted partition; lookups that no rule covers give no row."""
    open_rules: list[dict] = []
    for batch in batches:
        urls, rules = [], []
        columns = (batch.column(c).to_pylist() for c in ("key", "url", "rule", "opened"))
        for key, url, rule, opened in zip(*columns):
            if opened:
                open_rules = opened
            while open_rules and not key.startswith(open_rules[-1]["key"]):
                open_rules.pop()
            if rule is not None:
                open_rules.append({"key": key, "rule": rule})
            elif open_rules:
                urls.append(url)
                rules.append(open_rules[-1]["rule"])
        yield pa.RecordBatch.from_arrays([pa.array(urls, pa.string()), pa.array(rules, batch.schema.field("rule").type)], ["url", "rule"])


def _longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and ``rule`` for each distinct URL that a rule covers."""
    text = F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("text"), "verdict")
    rules = materialize(rules.groupBy(_key(_labels(F.col("host")), F.col("path")).alias("key")).agg(F.max(text).alias("rule")))
    longest = rules.agg(
        F.coalesce(F.max(F.length("key")), F.lit(0)).alias("key"), F.coalesce(F.max(F.size(F.split(F.split_part("key", F.lit("/"), F.lit(1)), r"\."))), F.lit(0)).alias("labels")
    ).first()
    labels = _labels(host(F.col("url")))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest.labels)))
    lookups = urls.filter(F.lit(longest.labels > 0)).select("url", labels.alias("labels"), path(F.col("url")).alias("path"), F.explode(depths).alias("depth"))
    key = F.left(_key(F.slice("labels", 1, F.col("depth")), F.col("path")), F.lit(longest.key))
    rows = rules.select("key", F.lit(None).cast("string").alias("url"), "rule").unionAll(lookups.select(key.alias("key"), "url", F.lit(None).alias("rule")))
    rows = materialize(rows.repartitionByRange("key", "url").sortWithinPartitions("key", "url")).withColumn("row", F.monotonically_increasing_id())

    first = rows.filter(F.col("row") % (1 << _ROW_BITS) == 0).select("row", F.col("key").alias("at"))
    outer = first.select("row", F.explode(F.sequence(F.lit(1), F.length("at"))).alias("size"), "at").select("row", F.left("at", F.col("size")).alias("key"))
    opened = outer.join(rules, "key").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("key", "rule"))).alias("opened"))
    # One row per partition, with the few rules nested around its first key.
    swept = rows.join(F.broadcast(opened), "row", "left").select("key", "url", "rule", "opened")
    return swept.mapInArrow(_sweep, rows.select("url", "rule").schema).groupBy("url").agg(F.max("rule").alias("rule"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``, which replace columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of two fitting rules of the same length
    the one with the longer host decides; of two equal rules the verdict that sorts last, so
    ``block`` wins over ``allow``.  A null in a rule's host or path counts as empty, and a rule without
    a host fits URLs without one.  A URL that no rule fits, null and malformed ones included, gets no rule and ``default``.
    """
    rules = rules.select(F.coalesce(lower_ascii(F.col("host")), F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    found = _longest_rules(pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct(), rules)
    found = found.select(F.col("url").alias("__url"), F.col("rule").alias("__rule"))
    joined = pages.join(found, F.coalesce(pages["url"], F.lit("")) == found["__url"], "left")
    judged = {"host": host(pages["url"]), "path": path(pages["url"]), "rule": F.col("__rule.text"), "verdict": F.coalesce("__rule.verdict", F.lit(default))}
    kept = [pages[c] for c in pages.columns if c not in judged]
    return joined.select(*kept, *[value.alias(name) for name, value in judged.items()])
