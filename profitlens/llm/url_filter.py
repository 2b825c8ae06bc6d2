"""URL filters by a cascade of Bloom filters.

A Bloom filter over the listed keys says yes to each of them and, wrongly, to a
few others. All keys of the corpus are known, so those others can be found; a
second filter holds them, a third the listed keys that the second takes for
them, and so on until no error is left. Asked about any key of the corpus, the
cascade is exact, and as it is a small constant in the plan, no join is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.operators.workspace import materialize

#: Bits for each key of a filter at least.
BITS_PER_KEY = 12
#: Listed keys at most. Their filter is part of the plan that every task gets: some megabytes at this size.
MAX_KEYS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, start of the path, and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for null and where ``://`` is missing."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    part = lambda i: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def candidate_keys(host: Column, path: Column, path_lengths: list[int], labels: int) -> Column:
    """Every rule that could fit: the host's last 1 to ``labels`` labels, each with the path's beginnings of these lengths."""
    known = F.split(host, r"\.")
    ends = F.sequence(F.lit(1), F.least(F.size(known), F.lit(labels)))
    domains = F.transform(ends, lambda n: F.array_join(F.slice(known, -n, n), "."))
    lengths = F.filter(F.lit(path_lengths), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda domain: F.transform(lengths, lambda n: F.concat(domain, F.substring(path, F.lit(1), n)))))


class BloomCascade:
    """Exact membership of ``listed`` keys for every key of ``universe``; both have a column ``key``.

    Nulls and repeats don't matter. A listed key outside the universe is still found. The more keys there are beside
    the listed ones, the more bits the first filter has for each, so it wrongly passes no more keys than are listed.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside = materialize(listed.where("key IS NOT NULL").select("key").distinct(), "listed-keys")
        outside = universe.where("key IS NOT NULL").select("key").distinct().join(inside, "key", "left_anti")
        count, others = inside.count(), universe.count()
        if count > MAX_KEYS:
            raise ValueError(f"{count} listed keys are too many for a filter; join them instead")
        self.levels: list[BloomFilter] = []
        while count:
            self.levels.append(BloomFilter(inside, count, others, len(self.levels)))
            wrong = outside.where(self.levels[-1].passes(F.col("key")))
            inside, outside, others = materialize(wrong, "wrongly-passed"), inside, count
            count = inside.count()

    def contains(self, key: Column) -> Column:
        """Whether the key is listed: the first filter that it doesn't pass decides."""
        verdict = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            verdict = F.when(self.levels[i].passes(key), verdict).otherwise(i % 2 == 1)
        return verdict


class BloomFilter:
    """A filter for ``count`` keys that few of ``others`` keys pass: a constant array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, others: int, level: int) -> None:
        bits = max(BITS_PER_KEY, math.ceil(math.log2(max(others / count, 1)) / math.log(2)) + 2)
        self.size = 64 * (count * bits // 64 + 1)
        self.seeds = [level * 1000 + i for i in range(round(bits * math.log(2)))]
        place = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        words = dict(place.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit)).collect())
        self.words = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(self.size // 64))), ",").cast("array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(self.size).cast("bigint")) for seed in self.seeds]

    def passes(self, key: Column) -> Column:
        passed = F.lit(True)
        for place in self._places(key):
            passed &= F.getbit(F.get(self.words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
        return passed


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict on each page's ``url`` by the longest of the rules that fit it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the URL's path starts with the rule's; a
    rule with both verdicts blocks. URLs without a rule get ``otherwise``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and
    ``verdict``, one row for each row of ``pages``.
    """
    rules = materialize(rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), F.size(F.split("host", r"\.")).alias("labels"), "verdict"), "url-rules")
    lengths = [row.n for row in rules.select("n").distinct().orderBy("n").collect()]
    labels = rules.agg(F.max("labels")).first()[0]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not lengths:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    keyed = urls.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths, labels))
    universe = materialize(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    blocked, allowed = (BloomCascade(rules.where(F.col("verdict") == verdict), universe) for verdict in ("block", "allow"))
    fitting = F.filter("keys", lambda key: blocked.contains(key) | allowed.contains(key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    return keyed.withColumn("rule", longest.key).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNull(), otherwise).when(blocked.contains(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages`` by the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
