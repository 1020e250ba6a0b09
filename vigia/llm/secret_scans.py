"""Secrets in every version of every file, by an incremental ledger of contents.

Versions are addressed by the digest of their content. The ledger, a Parquet
folder, records which rules have scanned which content and what they found;
only contents and rules that have not met are scanned, each content once
however many paths hold it, and the findings are joined back to all paths. A
changed rule gets a new version and is run over everything again, alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose `group` has at least `least` characters are secrets."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("key_block", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

LEDGER = "address string, rules array<string>, spans array<struct<start: long, stop: long, rule: string>>"


def _matches(rule: Rule, rank: int) -> Column:
    """What a rule matches, and the lengths of the text between the matches."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    scanned = F.array_contains("missing", rule.name) & F.col("text").rlike(rule.pattern)
    return F.when(scanned, F.struct(F.lit(rank).alias("rank"), found.alias("found"), F.transform(
        F.split("text", rule.pattern, -1), lambda gap: F.char_length(gap).cast("long")).alias("gaps")))


def _secrets(scanned: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Secrets among the matches in `scanned` (`address, hits`): one row each with its place in code points."""
    each = scanned.select("address", F.explode("hits").alias("hit")).select("address", "hit.rank", F.posexplode(F.arrays_zip("hit.gaps", "hit.found")).alias("place", "part")).where("part.found is not null")
    length = F.char_length("part.found").cast("long")
    stop = F.expr("sum(part.gaps + char_length(part.found)) over (partition by address, rank order by place)")
    value = F.coalesce(*(F.when(F.col("rank") == i, F.regexp_extract("part.found", r.pattern, r.group)) for i, r in enumerate(rules)))
    least = F.element_at(F.array(*(F.lit(r.least) for r in rules)), F.col("rank") + 1)
    rule = F.element_at(F.array(*(F.lit(r.name) for r in rules)), F.col("rank") + 1)
    return (each.select("address", rule.alias("rule"), stop.alias("stop"), length.alias("length"), (F.char_length(value) >= least).alias("secret"))
            .where("secret").select("address", F.struct((F.col("stop") - F.col("length")).alias("start"), "stop", "rule").alias("span")))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of `versions` (`address, text`) and append it.

    The ledger folder is made if it is missing. A run that fails leaves nothing
    half done: Spark publishes an append as a whole.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = (spark.read.schema(LEDGER).parquet(ledger).select("address", F.explode("rules").alias("rule"))
            .groupBy("address").agg(F.collect_set("rule").alias("seen")))
    # One text for each content: the copies of a common one are merged before the shuffle.
    contents = versions.groupBy("address").agg(F.first("text").alias("text")).join(seen, "address", "left")
    names = F.array(*(F.lit(r.name) for r in rules))
    missing = F.when(F.col("seen").isNull(), names).otherwise(F.array_except(names, "seen"))
    contents = contents.select("address", "text", missing.alias("missing")).where(F.size("missing") > 0)
    hits = F.filter(F.array(*(_matches(r, i) for i, r in enumerate(rules))), lambda hit: hit.isNotNull())
    scanned = contents.select("address", "missing", hits.alias("hits")).checkpoint()
    none = F.lit(None).cast("struct<start: long, stop: long, rule: string>")
    found = _secrets(scanned, rules).select("address", F.lit(None).cast("array<string>").alias("missing"), "span")
    (scanned.select("address", "missing", none.alias("span")).union(found).groupBy("address")
     .agg(F.first("missing", ignorenulls=True).alias("rules"), F.array_sort(F.collect_list("span")).alias("spans"))
     .write.mode("append").parquet(ledger))


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of all `versions` (`doc_id, text`; NULL text is empty) by the current rules.

    Returns one row per input row, `doc_id` and `spans`: start, rank (the place of
    the rule in `rules`), stop and kind, ordered by start and then rank. What
    former versions of a rule have found stays in the ledger only. Rows with
    equal texts have equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select("doc_id", F.sha2(text, 256).alias("address"), text.alias("text"))
    update_ledger(addressed.select("address", "text"), ledger, rules)
    names = F.array(*(F.lit(r.name) for r in rules))
    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(names, s["rule"]))
    spans = F.array_sort(F.transform(current, lambda s: F.struct(
        s["start"].alias("start"), (F.array_position(names, s["rule"]) - 1).cast("int").alias("rank"), s["stop"].alias("stop"), F.substring_index(s["rule"], "@", 1).alias("kind"))))
    entries = (versions.sparkSession.read.schema(LEDGER).parquet(ledger).where(F.arrays_overlap("rules", names)).where(F.size("spans") > 0)
               .groupBy("address").agg(spans.alias("spans")))
    found = addressed.select("doc_id", "address").join(entries, "address", "left")
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_digests(versions: DataFrame, ledger: str) -> DataFrame:
    """`scan_history` as counts and digests: `doc_id, n_assign, n_access, n_hex,
    base_sha256` (of the spans of those three kinds as kind:start:stop, joined
    by commas) and `spans` (all spans, written likewise)."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return scan_history(versions, ledger).select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
