"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. It is
trained on a small labelled table, such as the URLs matched by the rules. Inference needs no shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import with_pushdown_barrier
from dialtally.storage.folders import checkpoint, new_work_folder

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matched ``rule`` and its ``verdict``.

    The longest matching rule takes precedence. Ties prefer the longer host, then a block rule.
    ``rule`` and ``verdict`` are null if nothing matches. A URL that is null or has no ``://`` gets
    an empty host and path. The rules are embedded in the query plan as a literal, and each URL is
    checked against all of them.
    """
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK)
    )
    rules_json = json.dumps([rule._asdict() for rule in reversed(ranked_rules)])
    host, path = F.col("host"), F.col("path")

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    schema = "array<struct<verdict: string, host: string, path: string>>"
    best_match = F.get(F.filter(F.from_json(F.lit(rules_json), schema), matches_url), 0)
    parsed = pages.select("page_id", "url", *_parse_host_and_path())
    return with_pushdown_barrier(parsed, "winner", best_match).select(
        *parsed.columns,
        F.concat("winner.host", "winner.path").alias("rule"),
        "winner.verdict",
    )


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier over hashed n-grams. ``regression`` is None if there were no labels."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 10_000,
        num_features: int = 2**16,
        reg_param: float = 1e-3,
    ) -> UrlModel:
        """Train on the ``url`` of rows whose ``verdict`` is allow or block.

        Examples are deduplicated, then downsampled by hash to at most ``max_examples``.
        """
        label = (F.col("verdict") == BLOCK).cast("double").alias("label")
        examples = checkpoint(
            labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
            .select(*_parse_host_and_path(), label)
            .distinct()
            .orderBy(F.xxhash64("host", "path"), "label")
            .limit(max_examples)
        )
        if examples.isEmpty():
            return cls(None)
        estimator = LogisticRegression(
            family="binomial",
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        # Save and reload: a newly fitted model references its session, which may not serialize.
        path = new_work_folder(labelled_urls.sparkSession, "url-model")
        estimator.fit(_with_features(examples, num_features)).save(path)
        return cls(LogisticRegressionModel.load(path))

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

        If no rule matches, a URL is blocked when its block probability exceeds 0.5; a model fitted
        without labels allows it. Null, empty and long URLs and duplicate rows get no special
        handling. Other columns are ignored, and empty input produces an empty result.
        """
        classified = apply_rules(pages, rules)
        block_probability = F.lit(0.5)
        if self.regression:
            classified = self.regression.transform(
                _with_features(classified, self.regression.numFeatures)
            )
            block_probability = vector_to_array(F.col("probability"))[1]
        model_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
        verdict = F.coalesce("verdict", model_verdict).alias("verdict")
        return classified.withColumn("block_probability", block_probability).select(
            "page_id", "host", "path", "rule", verdict, "block_probability"
        )


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _with_features(urls: DataFrame, num_features: int) -> DataFrame:
    def extract_ngrams(col_name: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.col(col_name), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name), ngram))

    all_ngrams = F.concat(
        *(
            extract_ngrams(col_name, n)
            for col_name in ("host", "path")
            for n in GRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(urls.withColumn("grams", all_ngrams))
