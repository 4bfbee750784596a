"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A notice can be a small part of a long text, so the whole text, each paragraph and each line are
compared as separate passages. The Dice coefficient is twice the number of shared bigrams divided
by the sum of the two set sizes. It can only reach a threshold t if the smaller set is at least
t / (2 - t) times the size of the larger, so each passage is joined only with templates in that
size range. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.columns import with_pushdown_barrier
from dialtally.llm.frames import text_or_empty
from dialtally.llm.license_templates import LicenseTemplate, standard_templates
from dialtally.small_tables import create_literal_table

# Matches a copyright statement to the end of its sentence. Stripped because it varies by work.
_COPYRIGHT = r"(?:copyright|©)(?: |\(c\)|©)*+\d{4}[^\n]*?(?=\. |all rights|\n|\z)"

_PUNCTUATION = r"[^a-z \n\p{L}\p{N}]+"

# Prevents floating-point error from excluding a size or coefficient that is exactly on a bound.
_ROUNDING_TOLERANCE = 1e-9


def find_license_matches(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the best template match for each passage that meets the similarity threshold.

    The columns are ``doc_id``, ``scope`` (text, paragraph or line), the passage's 1-based
    ``number`` within that scope, ``license``, ``dice`` and the ``shared`` bigram count. Ties are
    broken by most shared bigrams, then by licence name. Case, punctuation, copyright statements
    and the spelling of "licence" are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    templates = standard_templates() if templates is None else templates
    template_index = _build_template_index(documents.sparkSession, templates, min_ratio)
    [vocabulary] = (
        template_index.select(F.explode("template")).agg(F.collect_set("col")).first()
    )

    # Prefilter on words, since bigrams are expensive to build. A passage has at least
    # (distinct words - 1) bigrams, and fewer shared bigrams than words found in any template.
    known_words = _filter_array_isin(
        "words", {word for bigram in vocabulary for word in bigram.split(" ")}
    )
    is_candidate = (
        F.size(known_words) > (F.size(F.array_distinct("words")) - 1) * min_ratio
    )
    passages = _extract_passages(documents).filter(is_candidate)
    passages = with_pushdown_barrier(passages, "bigrams", _bigrams(F.col("words")))
    known_bigrams = _filter_array_isin("bigrams", vocabulary)
    passage_size = F.size("bigrams")
    template_size = F.size("template")
    candidates = (
        with_pushdown_barrier(passages, "known", known_bigrams)
        .filter(F.size("known") >= passage_size * min_ratio)
        .withColumn("size_class", _size_class(passage_size))
        .join(F.broadcast(template_index), "size_class")
        .filter(
            passage_size.between(template_size * min_ratio, template_size / min_ratio)
        )
    )
    shared = F.col("shared")
    dice = (2 * shared / (passage_size + template_size)).alias("dice")
    return (
        with_pushdown_barrier(
            candidates, "shared", F.size(F.array_intersect("known", "template"))
        )
        .filter(dice >= threshold - _ROUNDING_TOLERANCE)
        .groupBy("doc_id", "text_hash", "scope", "number")
        .agg(F.min(F.struct(-dice, -shared, "license", dice, shared)).alias("best"))
        .select("doc_id", "scope", "number", "best.license", "best.dice", "best.shared")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return all ``licenses`` and the best match from ``find_license_matches`` per ``doc_id``.

    A document with no match, such as a null or empty text, gets an empty list and nulls. Long
    texts are scanned in full. Rows with the same id, including null, are treated as one document.
    Ties are broken by most shared bigrams. Other columns are ignored, and empty input produces
    empty output.
    """
    matches = find_license_matches(documents, templates, threshold)
    sort_key = F.struct(
        -F.col("dice"), -F.col("shared"), "license", "scope", "number", "dice"
    )
    return (
        matches.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("license").isNotNull(), sort_key)).alias("best"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .select(
            "doc_id",
            "best.license",
            "best.dice",
            "best.scope",
            "best.number",
            "licenses",
        )
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_ratio: float
) -> DataFrame:
    """Return each template's bigrams, with one row per size class a matching passage can have."""
    templates_df = create_literal_table(
        spark, map(LicenseTemplate._asdict, templates), "license string, text string"
    )
    size = F.size("template")
    size_classes = F.sequence(
        _size_class(size * min_ratio), _size_class(size / min_ratio)
    )
    return (
        templates_df.select("license", _words(_normalized_text()).alias("words"))
        .filter(F.size("words") > 1)
        .select("license", _bigrams(F.col("words")).alias("template"))
        .withColumn("size_class", F.explode(size_classes))
    )


def _extract_passages(documents: DataFrame) -> DataFrame:
    """Return ``words`` for each multi-word passage, skipping scopes that don't split the text."""

    def split_scope(scope: str, separator: str) -> Column:
        parts = F.when(F.col("text").rlike(separator), F.split("text", separator))
        return F.struct(F.lit(scope).alias("scope"), parts.alias("parts"))

    full_text = F.struct(F.lit("text").alias("scope"), F.array("text").alias("parts"))
    scopes = F.inline(
        F.array(
            full_text,
            split_scope("paragraph", r"\n[ \n]*\n"),
            split_scope("line", "\n"),
        )
    )
    keys = ["doc_id", "text_hash"]
    text_hash = F.xxhash64("text").alias("text_hash")
    passages = (
        documents.select("doc_id", text_hash, _normalized_text().alias("text"))
        .select(*keys, scopes)
        .select(*keys, "scope", F.posexplode("parts").alias("index", "passage"))
        .withColumn("number", F.col("index") + 1)
    )
    return with_pushdown_barrier(passages, "words", _words(F.col("passage"))).filter(
        F.size("words") > 1
    )


def _normalized_text() -> Column:
    text = F.regexp_replace(F.lower(text_or_empty()), _COPYRIGHT, "")
    return F.replace(
        F.regexp_replace(text, _PUNCTUATION, " "), F.lit("licenc"), F.lit("licens")
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")


def _bigrams(words: Column) -> Column:
    count = F.size(words) - 1
    pairs = F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.array_distinct(pairs)


def _filter_array_isin(array_col: str, allowed_values: Collection[str]) -> Column:
    return F.filter(array_col, lambda item: item.isin(sorted(allowed_values)))


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size))
