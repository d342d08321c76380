"""Document quality from its own measurements and from the site it comes from.

The document classifier weighs binned measurements by how much more often they
occur in good than in poor labelled documents. Sites add what the text does not
show: the share of good documents of a host is shrunk toward the share of all
documents, and that of a path below it toward its host, the more so the fewer
labels there are. The strength of the shrinking is estimated from how much the
sites differ. All counts are grouped sums over all labelled documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.quality_rules import rule_ledger
from runway.session import checkpoint_root
from runway.sources.tables import Tables

# Each feature is a measurement turned into a small whole number.
FEATURES = {
    "words": "least(12, cast(log2(n_words + 1) as int))",
    "repeated": "cast(least(8, 10 * n_repeat_words / greatest(n_words, 1)) as int)",
    "symbols": "cast(least(8, 8 * n_symbols / greatest(n_words, 1)) as int)",
    "repeated_lines": "cast(4 * n_dup_lines / greatest(n_lines, 1) as int)",
    "capitals": "cast(5 * n_upper / greatest(n_letters, 1) as int)",
    "word_length": "least(12, cast(word_chars / greatest(n_words, 1) as int))",
}
SMOOTHING = 1.0
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0
KEPT_FROM = 0.5


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def evidence(labelled: DataFrame) -> Column:
    """The summed log likelihood ratios of a row's features, from rows with a ``quality`` of 0 or 1.

    The table behind it has a row for each value of a feature, a few dozen in all.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.expr(value).alias("value"))
                                for name, value in FEATURES.items()))).alias("f")
    counts = (labelled.select("quality", pairs).groupBy("f.feature", "f.value")
              .agg(F.sum("quality").alias("good"), F.count("*").alias("n")).collect())
    result = F.lit(0.0)
    for name, value in FEATURES.items():
        own = [r for r in counts if r.feature == name]
        good, poor = sum(r.good for r in own), sum(r.n - r.good for r in own)
        chosen = F.lit(0.0)
        for r in own:
            share = ((r.good + SMOOTHING) / (good + SMOOTHING * len(own))) / ((r.n - r.good + SMOOTHING) / (poor + SMOOTHING * len(own)))
            chosen = F.when(F.expr(value) == r.value, F.log(F.lit(share))).otherwise(chosen)
        result = result + chosen
    return result


def strength(groups: DataFrame, good: str, n: str, mean: str) -> float:
    """How many labels the prior of a group is worth, from the spread of the groups' shares around their means.

    The expected squared deviation of a group is mean * (1 - mean) * (1/n + (1 - 1/n) / (strength + 1)).
    """
    spread = F.col(mean) * (1 - F.col(mean))
    row = groups.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * (F.pow(F.col(good) / F.col(n) - F.col(mean), 2))).alias("seen"),
        F.sum(spread).alias("chance"), F.sum(spread * (F.col(n) - 1)).alias("room")).first()
    if row.seen is None or not row.room or row.seen <= row.chance:
        return MOST_STRENGTH
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, row.room / (row.seen - row.chance) - 1))


def site_posteriors(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Shares of good documents per (host, path) and per host, and over all, from rows (host, path, quality)."""
    paths = labelled.groupBy("host", "path").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    total = hosts.agg(F.sum("host_good").alias("good"), F.sum("host_n").alias("n")).first()
    overall = ((total.good or 0) + SMOOTHING) / ((total.n or 0) + 2 * SMOOTHING)
    hosts = hosts.withColumn("overall", F.lit(overall))
    k = strength(hosts, "host_good", "host_n", "overall")
    hosts = hosts.select("host", ((F.col("host_good") + k * overall) / (F.col("host_n") + k)).alias("host_share"))
    paths = paths.join(hosts, "host")
    k = strength(paths, "good", "n", "host_share")
    return paths.select("host", "path", ((F.col("good") + k * F.col("host_share")) / (F.col("n") + k)).alias("path_share")), hosts, overall


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, text_column: str = "text") -> DataFrame:
    """Per document: doc_id, host, path, text_evidence, site_share, score (0 to 1) and kept (0.5 or more).

    ``labels`` has doc_id and quality. A site without labels takes the share of its
    host, a host without labels that of all documents; NULL hosts and paths count as
    empty names. NULL and empty texts are scored by their measurements of 0. Without
    any labels every score is 0.5.
    """
    ledger = rule_ledger(docs, {"doc_id": F.col("doc_id").cast("long"), "host": F.coalesce(host, F.lit("")),
                                "path": F.coalesce(path, F.lit(""))}, text_column)
    known = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    checkpoint_root(docs.sparkSession)
    labelled = ledger.join(known, "doc_id").drop("failures").checkpoint()
    text = evidence(labelled)
    paths, hosts, overall = site_posteriors(labelled)
    site = F.coalesce("path_share", "host_share", F.lit(overall))
    scored = (ledger.withColumn("text_evidence", text).join(paths, ["host", "path"], "left").join(hosts, "host", "left")
              .withColumn("site_share", site)
              .withColumn("score", 1 / (1 + F.exp(-(F.col("text_evidence") + logit(F.col("site_share")))))))
    return scored.select("doc_id", "host", "path", "text_evidence", "site_share", "score", (F.col("score") >= KEPT_FROM).alias("kept"))


def held_out() -> Column:
    """The fifth of the documents whose labels are not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the host and its language as the path below it."""
    tables = Tables(spark, folder)
    return score_quality(tables.read("documents"), tables.read("labels").where(~held_out()), F.col("source"), F.col("lang"))
