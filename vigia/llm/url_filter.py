"""URL verdicts by rules and, where no rule fits, by two character models.

URLs that rules allow or block are examples of accepted and rejected ones. For
each class a Markov model of variable order gives every character's probability
after the four before it, backing off to shorter contexts by how many different
characters have followed them (Witten-Bell smoothing). The score of a URL is the
mean log-ratio of the two models over its characters; the limit is the one
that best parts the examples kept aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
#: One in so many example URLs sets the limit instead of training the models.
KEPT_ASIDE = 5
#: Scores are told apart to a hundredth, from -10 to 10, when the limit is set.
STEPS, FARTHEST = 100, 10

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, where the path starts with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z lower-cased;
    from there up to `?` or `#`; and the rest. All are empty without `://`."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.lit(2**31 - 1))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, _CAPITALS, _SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"(?s)^[^?#]*(.*)", 1)


def fitting_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule (as a struct of `rule` and `verdict`) that fits columns `host` and `path`, else NULL."""
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*(
        F.when(((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length))


def _characters(urls: DataFrame) -> DataFrame:
    """Each character with the four before it, from the host on; one row for each place."""
    padded = F.concat(F.lit("\n" * ORDER), F.col("host"), F.col("path"), F.col("query"), F.lit("\n"))
    places = F.sequence(F.lit(1), F.char_length(padded) - ORDER)
    return urls.withColumn("padded", padded).withColumn("place", F.explode(places)).select(
        *urls.columns, F.substring("padded", F.col("place"), F.lit(ORDER + 1)).alias("gram"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """For `counts` (`gram, accepted, rejected`) of characters after their contexts:
    `gram, ratio`, the logarithm of the models' probabilities divided."""
    classes = ["accepted", "rejected"]
    levels = [counts]
    for _ in range(ORDER):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(*(F.sum(c).alias(c) for c in classes)))
    # Before any context: the share of each character, with one more of each.
    size = levels[-1].agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in classes)).first()
    model = levels[-1].select("gram", *((F.col(c) + 1) / F.lit(float((size[c] or 0) + size["n"])) for c in classes)).toDF("ending", *(f"p_{c}" for c in classes))
    for level in reversed(levels[:-1]):
        context = Window.partitionBy(F.expr("left(gram, char_length(gram) - 1)"))
        seen = level.select("gram", F.expr("substring(gram, 2)").alias("ending"), *classes,
                            *(F.sum(c).over(context).alias(f"n_{c}") for c in classes),
                            *(F.count_if(F.col(c) > 0).over(context).alias(f"t_{c}") for c in classes))
        smoothed = [F.when(F.col(f"n_{c}") == 0, F.col(f"p_{c}")).otherwise(
            (F.col(c) + F.col(f"t_{c}") * F.col(f"p_{c}")) / (F.col(f"n_{c}") + F.col(f"t_{c}"))).alias(f"p_{c}") for c in classes]
        model = seen.join(model, "ending").select(F.col("gram").alias("ending"), *smoothed)
    return model.select(F.col("ending").alias("gram"), (F.ln("p_accepted") - F.ln("p_rejected")).alias("ratio"))


def _limit(scored: DataFrame) -> float:
    """The score from which on to accept: the middle of the range that errs least
    on examples (`verdict, score`), each class counting alike; 0 if one class is missing."""
    step = F.floor(F.least(F.greatest("score", F.lit(-FARTHEST)), F.lit(FARTHEST)) * STEPS)
    bins = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")).orderBy("step").collect()
    accepted, rejected = sum(b.accepted for b in bins), sum(b.rejected for b in bins)
    if not accepted or not rejected:
        return 0.0
    errors, lost, passed = [], 0, rejected
    for b in bins:
        errors.append((lost / accepted + passed / rejected, b.step))
        lost, passed = lost + b.accepted, passed - b.rejected
    least = min(errors)[0]
    best = [i for i, (e, _) in enumerate(errors) if e == least][0]
    below = errors[best - 1][1] + 1 if best else errors[best][1]
    return (below + errors[best][1]) / 2 / STEPS


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge the `url` of every row of `pages` (`page_id, url`).

    Returns `page_id, host, path, rule` (the longest rule that fits, as host and
    path; else NULL), `verdict` (allow or block) and `score` (NULL where a rule
    decides; higher is likelier accepted). A NULL url has an empty host and path.
    The models read all that follows `://`; equal URLs are scored once. With no examples, every score is 0 and allowed.
    """
    host, path, query = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query")).withColumn("fit", fitting_rule(rules))
    urls = judged.select("host", "path", "query", "fit.verdict").distinct().withColumn(
        "aside", F.pmod(F.xxhash64("host", "path", "query"), F.lit(KEPT_ASIDE)) == 0).withColumn("address", F.unhex(F.md5(F.concat("host", "path", "query"))))
    train = {v: F.count_if((F.col("verdict") == v) & ~F.col("aside")) for v in ("allow", "block")}
    characters = _characters(urls)
    counts = characters.groupBy("gram").agg(train["allow"].alias("accepted"), train["block"].alias("rejected")).checkpoint()
    ratios = log_ratios(counts).checkpoint()
    open_urls = urls.where(F.col("verdict").isNull() | F.col("aside"))
    scores = (_characters(open_urls.select("address", "host", "path", "query")).select("address", "gram").join(ratios, "gram")
              .groupBy("address").agg(F.avg("ratio").alias("score")))
    scored = open_urls.join(scores, "address").select("host", "path", "query", "verdict", "score").checkpoint()
    limit = _limit(scored.where("verdict is not null"))
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return judged.join(scored.where("verdict is null").drop("verdict"), ["host", "path", "query"], "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_model).alias("verdict"), "score")
