"""URL filtering: host and path rules first, then gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import durable, pinned, without

FEATURES = [
    "url_length", "host_length", "host_depth", "path_depth", "digit_share", "hyphens", "entropy", "parameters",
    "suffix_blocked", "suffix_seen",
]
# Rows of the suffix statistics are at most the training rows, so they may go to every task.
MAX_TRAINING = 20_000
HIDDEN_SUFFIXES = 4  # one training row in so many


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # "allow" or "block"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> dict[str, Column]:
    """Host (small ASCII letters) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(url.contains("://"), F.expr("substring(_url, locate('://', _url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return {"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path}


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, verdict); null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(
            rule.path
        )
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of ``_url``, ``host`` and ``path``; ``_suffix`` is the host's last label and the first folder."""
    text = F.coalesce(F.col("_url"), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    # Shannon entropy of the characters, from each distinct character's count.
    entropy = F.expr(
        """aggregate(array_distinct(split(_text, '')), 0D, (total, c) -> total
             - (length(_text) - length(replace(_text, c, ''))) / length(_text)
             * log2((length(_text) - length(replace(_text, c, ''))) / length(_text)))"""
    )
    prepared = pinned(urls, _text=text)
    return prepared.withColumns(
        {
            "url_length": F.length(text).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_depth": (F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))).cast("double"),
            "path_depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
            "digit_share": (length - F.length(F.regexp_replace(text, "[0-9]", ""))) / length,
            "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
            "entropy": F.when(F.length(text) > 0, entropy).otherwise(0.0),
            "parameters": F.when(text.contains("?"), F.length(F.regexp_replace(text, "[^=]", ""))).otherwise(0).cast(
                "double"
            ),
            "_suffix": F.concat_ws(
                "/", F.substring_index("host", ".", -1), F.regexp_extract("path", r"^/([a-z]{1,12})(?:/|$)", 1)
            ),
        }
    ).drop("_text")


@dataclass
class UrlModel:
    """Trees and the suffix statistics they were trained with."""

    trees: PipelineModel | None
    suffixes: DataFrame | None
    usual: str  # the verdict where only one kind of label was seen

    def judged(self, featured: DataFrame) -> DataFrame:
        """Add ``blocked_probability`` (null without trees) and ``model_verdict``."""
        if self.trees is None:
            return featured.withColumns(
                {"blocked_probability": F.lit(None).cast("double"), "model_verdict": F.lit(self.usual)}
            )
        scored = self.trees.transform(_with_suffixes(featured, self.suffixes))
        probability = vector_to_array("probability")[1]
        return scored.withColumn("blocked_probability", probability).withColumn(
            "model_verdict", F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
        )


def _with_suffixes(featured: DataFrame, suffixes: DataFrame) -> DataFrame:
    return featured.join(F.broadcast(suffixes), "_suffix", "left").fillna(
        {"suffix_blocked": 0.5, "suffix_seen": 0.0}
    )


def train_url_model(labelled: DataFrame, max_rows: int = MAX_TRAINING, trees: int = 20, depth: int = 4) -> UrlModel:
    """Boosted trees from featured rows with ``verdict``, on at most ``max_rows`` chosen by a hash of the URL."""
    sample = durable(
        labelled.withColumn("_order", F.xxhash64("_url")).orderBy("_order", "_url").limit(max_rows).drop("_order")
    )
    verdicts = {r["verdict"] for r in sample.select("verdict").distinct().collect()}
    if len(verdicts) < 2:
        return UrlModel(None, None, verdicts.pop() if verdicts else "allow")
    blocked = (F.col("verdict") == "block").cast("double")
    suffixes = durable(
        sample.groupBy("_suffix").agg(
            ((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
            F.log1p(F.count("*")).alias("suffix_seen"),
        )
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=trees, maxDepth=depth, seed=7)
    # Some rows hide their suffix, so that the trees learn what to make of one never seen.
    hidden = F.pmod(F.xxhash64("_url", F.lit("hidden")), F.lit(HIDDEN_SUFFIXES)) == 0
    marked = sample.withColumn("blocked", blocked).withColumn("_suffix", F.when(~hidden, F.col("_suffix")))
    # Both verdicts weigh the same: how often the rules block says nothing about other hosts.
    share = sample.agg(F.avg(blocked)).first()[0]
    weight = F.when(F.col("blocked") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    rows = _with_suffixes(marked.withColumn("weight", weight), suffixes)
    return UrlModel(Pipeline(stages=[assembler, gbt]).fit(rows), suffixes, "allow")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_probability`` to every row.

    The longest fitting rule decides. Where none fits, boosted trees do: they learn from
    ``labelled`` (``url``, ``verdict``), or without it from the rows that the rules decide.
    ``blocked_probability`` is null where a rule decided. A null URL, or one without
    ``://``, has an empty host and path and is left to the trees. Input columns named like a
    result are replaced.
    """
    added = ["host", "path", "rule", "verdict", "blocked_probability"]
    kept = without(pages, [*added, *FEATURES, "_url", "_text", "_suffix", "_found", "features", "probability"])
    prepared = pinned(kept.withColumn("_url", F.col(url).cast("string")), **url_parts(F.col("_url")))
    ruled = pinned(prepared, _found=matching_rule(rules))
    if labelled is None:
        examples = ruled.where("_found IS NOT NULL").select("_url", "host", "path", F.col("_found.verdict"))
    else:
        known = labelled.where("verdict IS NOT NULL").select(F.col("url").cast("string").alias("_url"), "verdict")
        examples = pinned(known, **url_parts(F.col("_url")))
    model = train_url_model(with_features(examples))
    judged = model.judged(with_features(ruled))
    by_rule = F.col("_found").isNotNull()
    return judged.select(
        *kept.columns,
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), F.col("model_verdict")).alias("verdict"),
        F.when(~by_rule, F.col("blocked_probability")).alias("blocked_probability"),
    )
