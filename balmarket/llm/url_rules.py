"""Allow and block rules for page addresses, matched by a trie.

A rule is written ``host/path``. It fits its host and all subdomains when the
address's path starts with the rule's. The longest fitting rule decides; an
address that no rule fits gets the default verdict.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.sources.tables import read_table

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Trie:
    """Host labels from the last to the first, then path segments from the first to the last.

    The last piece of a rule's path need not end at a slash, so it is kept at
    its node as a prefix of the next segment. Nodes are numbers and 0 is the
    root, so that even a very deep trie can be sent.
    """

    def __init__(self, rules: Iterable[str]):
        self.steps: dict[tuple[int, str, str], int] = {}
        self.ends: dict[int, dict[str, str]] = {}
        for rule in rules:
            host, slash, path = rule.partition("/")
            *segments, last = f"{slash}{path}".split("/")
            node = 0
            for step in [("host", label) for label in reversed(host.split("."))] + [("path", s) for s in segments]:
                node = self.steps.setdefault((node, *step), len(self.steps) + 1)
            self.ends.setdefault(node, {})[last] = rule

    def longest(self, host: str, path: str) -> str | None:
        """The longest rule that fits; of equally long ones the one with the longer host."""
        fitting: list[str] = []
        hosts, node = [], 0
        for label in reversed(host.split(".")):
            node = self.steps.get((node, "host", label))
            if node is None:
                break
            hosts.append(node)
        for node in hosts:
            for segment in path.split("/"):
                fitting += [rule for last, rule in self.ends.get(node, {}).items() if segment.startswith(last)]
                node = self.steps.get((node, "path", segment))
                if node is None:
                    break
        return max(fitting, key=lambda rule: (len(rule), rule.find("/")), default=None)


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address column; both empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced.

    Every row is judged on its own, so repeated rows and null or malformed
    addresses stay, the latter with an empty host and the default verdict.
    The trie is built once and sent to every executor; it is no larger than
    the rules, which the caller holds in memory already.
    """
    sent = pages.sparkSession.sparkContext.broadcast((Trie(rules), rules))

    def judge(host: pa.Array, path: pa.Array) -> pa.Array:
        trie, verdicts = sent.value
        found = [trie.longest(h, p) for h, p in zip(host.to_pylist(), path.to_pylist())]
        verdict = pa.array([verdicts.get(rule, default) for rule in found], pa.string())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), verdict], ["rule", "verdict"])

    host, path = url_parts(url)
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", F.arrow_udf(judge, "struct<rule string, verdict string>").asNondeterministic()("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict of the standing rules on its address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
