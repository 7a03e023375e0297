"""Document quality scoring with hierarchical empirical Bayes, combining text features with host and path priors.

A classifier predicts the probability that each document is high quality. These probabilities are modelled as varying
around a per-path mean, the path means around a per-host mean, and the host means around the corpus mean. The three
variances are estimated from grouped sums, as in Jewell's (1975) hierarchical credibility model, so a site with few
documents is shrunk towards its parent level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from tarry.functions.columns import ColumnOrName, as_column
from tarry.llm.arrays import to_list_array
from tarry.llm.frames import sample_labels, materialize_to_storage
from tarry.llm.logistic import fit_logistic
from tarry.llm.texts import Texts, rebatch_by_bytes, ngram_hashes, text_or_empty
from tarry.sources.folders import materialize

# Byte classes whose relative frequencies are features. Lowercase letters and non-ASCII bytes make up the remainder.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
FEATURE_COUNT = len(BYTE_CLASSES) + 5
_SHORT_WORD_BYTES = 3
# Priors are clipped to [margin, 1 - margin], so strong evidence in the text can always outweigh them.
_PRIOR_MARGIN = 0.01


def extract_text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and features: byte-class, short-word and repetition ratios, and two log lengths."""
    texts, num_texts = Texts.of(column), len(column)
    words = texts.words()
    byte_lengths = np.diff(texts.offsets)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    num_classes = len(BYTE_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(num_texts) * num_classes, byte_lengths)
        + byte_to_class[texts.data]
    )
    byte_counts = np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, 1:]

    hashes = words.hashes()
    text_indices, ngram_starts = words.ngrams(3)
    trigram_keys = np.sort(
        text_indices << 40
        | (ngram_hashes(hashes, 3)[ngram_starts] >> np.uint64(24)).view(np.int64)
    )
    repeated_trigram_counts = np.bincount(
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40,
        minlength=num_texts,
    )
    text_indices, ngram_starts = words.ngrams(2)
    adjacent_repeat_counts = np.bincount(
        text_indices, hashes[ngram_starts] == hashes[ngram_starts + 1], num_texts
    )
    short_word_counts = np.bincount(
        words.owners(), words.ends - words.starts <= _SHORT_WORD_BYTES, num_texts
    )
    word_counts = np.maximum(words.counts, 1)
    word_ratios = (
        np.column_stack(
            (short_word_counts, repeated_trigram_counts, adjacent_repeat_counts)
        )
        / word_counts[:, None]
    )
    ratio_features = np.sqrt(
        np.column_stack(
            (byte_counts / np.maximum(byte_lengths, 1)[:, None], word_ratios)
        )
    )
    return words.counts, np.column_stack(
        (ratio_features, np.log(word_counts), np.log1p(byte_lengths / word_counts))
    )


def _featurize(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and ``features``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            word_counts, features = extract_text_features(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(word_counts)
            )
            yield with_counts.append_column(
                "features",
                to_list_array(features.ravel(), np.full(len(batch), FEATURE_COUNT)),
            )

    new_columns = {
        "n_words": lit(None).cast("long"),
        "features": lit(None).cast("array<double>"),
    }
    return df.mapInArrow(
        featurize_batches, df.drop("text").withColumns(new_columns).schema
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over the features from :func:`extract_text_features`."""

    bias: float
    weights: tuple[float, ...]

    def logit(self, features: Column) -> Column:
        """Return the log odds that a document is high quality."""
        return sum(
            (weight * features[i] for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 20_000,
) -> QualityModel:
    """Train on a deterministic sample of at most ``max_documents`` labelled documents.

    Features are collected to the driver, but the text is not. Null labels and blank texts are ignored, and duplicate
    ids count once. Without labels, the model predicts 0.5 for every text.
    """
    sampled_labels = broadcast(sample_labels(labels, label_column, max_documents))
    sample = _featurize(
        docs.select(col("doc_id").cast("long"), text_or_empty()).join(
            sampled_labels, "doc_id"
        )
    )
    sample = (
        sample.where("n_words > 0")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
    table = sample.toArrow().sort_by("doc_id")
    if not len(table):
        return QualityModel(0.0, (0.0,) * FEATURE_COUNT)
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    design_matrix = np.column_stack((np.ones(len(table)), (features - mean) / scale))
    bias, *weights = fit_logistic(
        design_matrix, table["label"].to_numpy(), np.zeros(FEATURE_COUNT + 1), 1.0
    )
    weights = np.array(weights) / scale
    return QualityModel(float(bias - weights @ mean), tuple(weights.tolist()))


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host of a URL without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: ColumnOrName) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN))
    return log(clipped / (1 - clipped))


def _estimate_variance(excess_sum_squares: float | None, weight: float | None) -> float:
    """Estimate a variance by the method of moments, returning zero if it is negative or the data are insufficient."""
    return max(excess_sum_squares / weight, 0.0) if weight and weight > 1e-6 else 0.0


def _with_priors(scored_docs: DataFrame) -> tuple[DataFrame, float]:
    """Return the documents with leave-one-out ``host_prior`` and ``path_prior`` columns, and the corpus mean."""
    text_score = col("text_score")
    doc_count = col("size")
    score_sum = col("total")
    aggregations = [
        count("*").alias("size"),
        F.sum(text_score).alias("total"),
        F.sum(text_score * text_score).alias("squares"),
    ]
    path_stats = materialize(scored_docs.groupBy("host", "path").agg(*aggregations))
    host_stats = path_stats.groupBy("host").agg(
        F.sum(col("squares") - score_sum * score_sum / doc_count).alias("within"),
        F.sum(doc_count - 1).alias("within_freedom"),
        (
            F.sum(score_sum * score_sum / doc_count)
            - F.sum(score_sum) ** 2 / F.sum(doc_count)
        ).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        (F.sum(doc_count) - F.sum(doc_count**2) / F.sum(doc_count)).alias(
            "between_weight"
        ),
    )
    anova = host_stats.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in host_stats.columns[1:])
    ).first()
    # If every path has a single document, fall back to the Bernoulli(0.5) variance.
    within_variance = (
        max(_estimate_variance(anova.within, anova.within_freedom), 1e-6)
        if anova.within_freedom
        else 0.25
    )
    path_variance = _estimate_variance(
        anova.between - anova.between_freedom * within_variance, anova.between_weight
    )

    host_weight = col("host_weight")
    host_weighted_sum = col("host_mass")
    path_weight = 1 / (path_variance + within_variance / doc_count)
    weighted_path_mean = path_weight * score_sum / doc_count
    host_stats = path_stats.groupBy("host").agg(
        F.sum(path_weight).alias("host_weight"),
        F.sum(weighted_path_mean).alias("host_mass"),
    )
    host_stats = materialize(host_stats)
    excess_sum_squares = (
        F.sum(host_weighted_sum * host_weighted_sum / host_weight)
        - F.sum(host_weighted_sum) ** 2 / F.sum(host_weight)
        - (count("*") - 1)
    )
    normalizer = when(
        count("*") > 1, F.sum(host_weight) - F.sum(host_weight**2) / F.sum(host_weight)
    )
    host_variance = _estimate_variance(
        *host_stats.agg(excess_sum_squares, normalizer).first()
    )
    damping = 1 + host_variance * host_weight
    corpus_mean = (
        host_stats.agg(
            F.sum(host_weighted_sum / damping) / F.sum(host_weight / damping)
        ).first()[0]
        or 0.0
    )

    host_prior = (
        corpus_mean + host_variance * (host_weighted_sum - weighted_path_mean)
    ) / (1 + host_variance * (host_weight - path_weight))
    path_stats = materialize(
        path_stats.join(host_stats, "host").select(
            "host", "path", doc_count, score_sum, host_prior.alias("host_prior")
        )
    )
    path_prior = (
        within_variance * col("host_prior") + path_variance * (score_sum - text_score)
    ) / (within_variance + path_variance * (doc_count - 1))
    return (
        scored_docs.join(path_stats, ["host", "path"]).withColumn(
            "path_prior", path_prior
        ),
        corpus_mean,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep`` for every row.

    ``text_score`` is the classifier's predicted probability. ``host_prior`` is the host's posterior mean given its
    other paths, and ``path_prior`` is the path's posterior mean given the host and the path's other documents, so no
    text is counted twice. ``score`` multiplies the classifier's odds by the odds ratio of ``path_prior`` to the
    corpus mean.

    Text is read once and never shuffled. Site statistics are aggregated map-side, and adaptive query execution
    handles skewed sites when they are joined back. A null host or path is treated as an empty string. Null or blank
    text scores 0. Duplicate rows and rows with null ids are all counted, and other columns are ignored.
    """
    host, path = (
        coalesce(as_column(level).cast("string"), lit("")) for level in (host, path)
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        host.alias("host"),
        path.alias("path"),
        text_or_empty(),
    )
    logit = when(col("n_words") > 0, model.logit(col("features"))).otherwise(
        float("-inf")
    )
    scored_docs = materialize_to_storage(
        _featurize(texts).select("doc_id", "host", "path", logit.alias("logit"))
    )
    scored_docs, corpus_mean = _with_priors(
        scored_docs.withColumn("text_score", _sigmoid(col("logit")))
    )
    score = _sigmoid(
        col("logit") + _logit(col("path_prior")) - _logit(lit(corpus_mean))
    )
    keep = (score >= threshold).alias("keep")
    return scored_docs.select(
        "doc_id", "text_score", "host_prior", "path_prior", score.alias("score"), keep
    )
