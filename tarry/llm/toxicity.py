"""Toxicity scoring with noisy-OR multiple-instance learning (Maron and Lozano-Pérez, 1998; Viola et al., 2005).

A document is toxic if any of its sentences is. Training needs only document-level labels, but the model also
scores each sentence, which is used to locate the toxic spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    octet_length,
    xxhash64,
)

from tarry.llm.arrays import (
    flatten,
    to_list_array,
    lookup_sorted,
    sizes_to_offsets,
    sigmoid,
)
from tarry.llm.frames import sample_labels, materialize_to_storage
from tarry.llm.logistic import fit_logistic
from tarry.llm.texts import Texts, Words, between, rebatch_by_bytes, text_or_empty

# Prefixes of these byte lengths are used as features alongside full words, so the model generalizes to inflections.
STEM_BYTES = (4, 5, 6)

# Assumed fraction of incorrect labels.
_LABEL_NOISE = 0.02
# Feature selection thresholds: minimum odds ratio for the toxic class and minimum log-likelihood ratio.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 3.0, 6.0
_LASSO, _RIDGE = 0.1, 0.05
_STEPS, _STEP_SIZE = 200, 0.2


@dataclass(frozen=True)
class _Sentences:
    """Sentences in a batch of texts; sentence ``i`` spans ``sizes[i]`` words starting at word ``first[i]``."""

    words: Words
    first: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Sentences":
        """Split texts into sentences at newlines and at whitespace following ``.``, ``?`` or ``!``."""
        texts = Texts.of(column)
        words, data = texts.terms(), texts.data
        terminators = np.flatnonzero(
            (data[:-1] == ord(".")) | (data[:-1] == ord("?")) | (data[:-1] == ord("!"))
        )
        terminators = terminators[between(data[terminators + 1], "\t", " ")]
        is_sentence_start = np.zeros(len(words.starts) + 1, dtype=bool)
        for boundaries in (
            terminators,
            np.flatnonzero(data == ord("\n")),
            texts.offsets,
        ):
            is_sentence_start[np.searchsorted(words.starts, boundaries)] = True
        first_word = np.flatnonzero(is_sentence_start)
        return cls(words, first_word[:-1], np.diff(first_word))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and feature key of every feature occurrence."""
        occurrences = [
            (np.arange(len(self.words.starts)), self.words.hashes()),
            *map(self.words.prefixes, STEM_BYTES),
        ]
        word_idx, key = map(np.concatenate, zip(*occurrences))
        return word_idx, key.view(np.int64)

    def bags(self, feature_keys: np.ndarray) -> "_Bags":
        """Build the model input for ``feature_keys``, which must be sorted."""
        word_idx, key = self.features()
        matched, feature_idx = lookup_sorted(feature_keys, key)
        sentence_idx = np.searchsorted(self.first, word_idx[matched], "right") - 1
        order = np.argsort(sentence_idx, kind="stable")
        sentence_counts = np.diff(np.searchsorted(self.first, self.words.offsets))
        return _Bags(
            self.words.counts, sentence_counts, sentence_idx[order], feature_idx[order]
        )

    def spans(
        self, sentence_idx: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences within their documents."""
        words = self.words
        first_word = self.first[sentence_idx]
        continuation_bytes = np.flatnonzero(words.texts.data >> 6 == 0b10)
        byte_offsets = (
            words.texts.offsets[doc_idx],
            words.starts[first_word],
            words.ends[first_word + self.sizes[sentence_idx] - 1],
        )
        doc_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        return start - doc_start, end - doc_start


@dataclass(frozen=True)
class _Bags:
    """Word and sentence counts per document, plus each feature occurrence with its batch-wide sentence index."""

    words: np.ndarray
    sentences: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    SCHEMA = "words long, sentences long, sentence array<int>, feature array<int>"

    def owners(self) -> np.ndarray:
        """Return the document index of each sentence."""
        return np.repeat(np.arange(len(self.words)), self.sentences)

    def log_lengths(self) -> np.ndarray:
        """Return the log word count of each document, centred at about 100 words."""
        return np.log((self.words + 1) / 100)

    def to_columns(self) -> dict[str, np.ndarray | pa.Array]:
        """Serialize to columns with one row per document."""
        doc_idx = self.owners()[self.sentence]
        feature_counts = np.bincount(doc_idx, minlength=len(self.words))
        sentence_idx = to_list_array(
            (self.sentence - sizes_to_offsets(self.sentences)[doc_idx]).astype(
                np.int32
            ),
            feature_counts,
        )
        feature_idx = to_list_array(self.feature.astype(np.int32), feature_counts)
        return {
            "words": self.words,
            "sentences": self.sentences,
            "sentence": sentence_idx,
            "feature": feature_idx,
        }

    @classmethod
    def from_columns(cls, table: pa.Table) -> "_Bags":
        """Deserialize the columns produced by :meth:`to_columns`."""
        sentence_counts = table["sentences"].to_numpy()
        sentence_idx, feature_counts = flatten(table["sentence"])
        sentence_idx = sentence_idx + np.repeat(
            sizes_to_offsets(sentence_counts)[:-1], feature_counts
        )
        return cls(
            table["words"].to_numpy(),
            sentence_counts,
            sentence_idx,
            flatten(table["feature"])[0],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model whose sentence logit sums ``bias``, feature ``weights`` and ``dilution`` * log document length.

    The length term stops the many non-toxic sentences in a long document from inflating its score.
    ``calibration`` maps the noisy-OR of the sentences to the document score.
    """

    keys: np.ndarray
    weights: np.ndarray
    bias: float = -6.0
    dilution: float = -1.0
    calibration: tuple[float, ...] = (0.0, 1.0, 0.0)

    def logits(self, bags: _Bags) -> np.ndarray:
        """Compute the logit of each sentence."""
        base = np.repeat(self.bias + self.dilution * bags.log_lengths(), bags.sentences)
        return base + np.bincount(bags.sentence, self.weights[bags.feature], len(base))

    def scores(self, bags: _Bags) -> np.ndarray:
        """Return the probability that each document is toxic, or zero if it has no words."""
        return sigmoid(
            _build_calibration_features(bags, self.logits(bags)) @ self.calibration
        ) * (bags.words > 0)


def _compute_hazards(bags: _Bags, logits: np.ndarray) -> np.ndarray:
    """Compute ``-log P(no toxic sentence)`` for each document; the noisy-OR is ``1 - exp(-hazard)``."""
    return np.bincount(bags.owners(), np.logaddexp(0, logits), len(bags.words))


def _build_calibration_features(bags: _Bags, logits: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (
            np.ones(len(bags.words)),
            np.log(_compute_hazards(bags, logits) + 1e-9),
            bags.log_lengths(),
        )
    )


def _fit_noisy_or(
    feature_keys: np.ndarray, bags: _Bags, labels: np.ndarray
) -> ToxicityModel:
    """Fit by maximum likelihood using Adam, with an elastic net penalty and non-negative weights."""
    # A document's featureless sentences share a logit, so collapse them into one row weighted by their count.
    active_sentences, row_idx = np.unique(bags.sentence, return_inverse=True)
    doc_idx = bags.owners()[active_sentences]
    row_weights = np.concatenate(
        (
            np.ones(len(doc_idx)),
            bags.sentences - np.bincount(doc_idx, minlength=len(labels)),
        )
    )
    doc_idx = np.concatenate((doc_idx, np.arange(len(labels))))
    log_length = bags.log_lengths()[doc_idx]

    prior = np.array([ToxicityModel.bias, ToxicityModel.dilution])
    params = np.concatenate((prior, np.ones(len(feature_keys))))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        base, weights = params[:2], params[2:]
        logits = (
            base[0]
            + base[1] * log_length
            + np.bincount(row_idx, weights[bags.feature], len(doc_idx))
        )
        p_clean = (1 - 2 * _LABEL_NOISE) * np.exp(
            -np.bincount(doc_idx, row_weights * np.logaddexp(0, logits))
        )
        grad_hazard = np.where(
            labels,
            -p_clean / (1 - _LABEL_NOISE - p_clean),
            p_clean / (_LABEL_NOISE + p_clean),
        )
        grad_logits = grad_hazard[doc_idx] * row_weights * sigmoid(logits)
        grad_weights = (
            np.bincount(bags.feature, grad_logits[row_idx], len(feature_keys))
            + _LASSO
            + _RIDGE * weights
        )
        grad_base = (
            np.array([grad_logits.sum(), (grad_logits * log_length).sum()])
            + base
            - prior
        )
        grad = np.concatenate((grad_base, grad_weights))

        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = _STEP_SIZE * min(1, 2 - 2 * step / (_STEPS + 1))
        params = params - learning_rate * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
        params[2:] = np.maximum(params[2:], 0)
    return ToxicityModel(feature_keys, params[2:], params[0], params[1])


def _calibrate(model: ToxicityModel, bags: _Bags, labels: np.ndarray) -> ToxicityModel:
    """Calibrate with Platt scaling, discarding toxic labels that no sentence supports as label noise."""
    logits = model.logits(bags)
    is_reliable = (bags.words > 0) & (
        (labels == 0) | (_compute_hazards(bags, logits) > 5 * _LABEL_NOISE)
    )
    calibration = fit_logistic(
        _build_calibration_features(bags, logits)[is_reliable],
        labels[is_reliable],
        np.array(model.calibration),
        1.0,
    )
    is_active = model.weights > 0
    return replace(
        model,
        keys=model.keys[is_active],
        weights=model.weights[is_active],
        calibration=tuple(calibration),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features once per distinct word in a document: repeats add no evidence, but new inflections do."""
    for batch in rebatch_by_bytes(batches):
        sentences = _Sentences.of(batch["text"])
        word_idx, key = sentences.features()
        doc_idx = sentences.words.owners()
        is_first = np.zeros(len(doc_idx), dtype=bool)
        is_first[
            np.unique(
                sentences.words.hashes() + doc_idx.view(np.uint64), return_index=True
            )[1]
        ] = True
        occurrences = pa.table(
            {"key": key, "label": batch["label"].to_numpy()[doc_idx[word_idx]]}
        ).filter(is_first[word_idx])
        counts = occurrences.group_by("key", use_threads=False).aggregate(
            [("label", "count"), ("label", "sum")]
        )
        yield from counts.select(["key", "label_count", "label_sum"]).to_batches()


def _select_toxic_features(
    sample: DataFrame, base_rate: float, max_features: int
) -> np.ndarray:
    """Return the sorted keys of the features most strongly associated with toxic documents."""
    counts = sample.mapInArrow(
        _count_features, "key long, label_count long, label_sum long"
    )
    totals = counts.groupBy("key").agg(
        F.sum("label_count").alias("uses"), F.sum("label_sum").alias("toxic")
    )
    total_count = col("uses")
    toxic_count = col("toxic")
    clean_term = coalesce(
        (total_count - toxic_count)
        * log((1 - toxic_count / total_count) / (1 - base_rate)),
        lit(0),
    )
    log_likelihood_ratio = (
        toxic_count * log(toxic_count / total_count / base_rate) + clean_term
    )
    meets_odds_ratio = (
        toxic_count * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (total_count - toxic_count) * base_rate
    )
    candidates = totals.where(
        meets_odds_ratio & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return np.sort(
        candidates.orderBy(log_likelihood_ratio.desc(), "key")
        .limit(max_features)
        .toArrow()["key"]
        .to_numpy()
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Train on a deterministic sample of labelled documents, capped at ``max_documents`` and ``max_bytes`` of text.

    Feature counting and extraction run on Spark; only occurrences of the top ``max_features`` features are
    collected to the driver. Null labels are ignored and identical texts are deduplicated. If there are no labels
    or no informative features, the model flags nothing as toxic.
    """
    sampled_labels = broadcast(sample_labels(labels, label_column, max_documents))
    labelled_docs = docs.select(col("doc_id").cast("long"), "text").join(
        sampled_labels, "doc_id"
    )
    sample = (
        labelled_docs.groupBy(text_or_empty())
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
    sample = materialize_to_storage(
        sample.where(octet_length("text") <= max_bytes // 16), bulk=True
    )

    sizes = (
        sample.select("draw", "label", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    sizes = sizes.filter(np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes)
    text_hashes, targets, lengths = (column.to_numpy() for column in sizes.columns)
    untrained_model = ToxicityModel(np.empty(0, np.int64), np.empty(0))
    if len(set(targets)) < 2:
        return untrained_model
    sample = sample.where(col("draw") <= int(text_hashes[-1]))
    # Rare features occur mostly in long texts, so they must also exceed the byte-weighted toxic rate.
    feature_keys = _select_toxic_features(
        sample,
        float(max(targets.mean(), np.average(targets, weights=lengths + 1))),
        max_features,
    )
    if not len(feature_keys):
        return untrained_model

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            columns = _Sentences.of(batch["text"]).bags(feature_keys).to_columns()
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], **columns}
            )

    table = (
        sample.mapInArrow(extract_features, f"draw long, label int, {_Bags.SCHEMA}")
        .toArrow()
        .sort_by("draw")
    )
    bags = _Bags.from_columns(table)
    targets = table["label"].to_numpy()
    return _calibrate(_fit_noisy_or(feature_keys, bags, targets), bags, targets)


def _predict_toxicity(model: ToxicityModel, threshold: float) -> Column:
    """Return a struct column with the toxicity ``score`` and toxic spans (``offences``) of the ``text`` column."""

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences.of(texts)
        bags = sentences.bags(model.keys)
        doc_idx = bags.owners()
        sentence_scores = sigmoid(model.logits(bags))
        doc_scores = model.scores(bags)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        flagged_idx = np.flatnonzero(
            (doc_scores >= threshold)[doc_idx]
            & (sentence_scores >= max_scores[doc_idx] / 2)
        )
        fields = [
            *sentences.spans(flagged_idx, doc_idx[flagged_idx]),
            sentence_scores[flagged_idx],
        ]
        toxic_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        toxic_spans = to_list_array(
            toxic_spans, np.bincount(doc_idx[flagged_idx], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [doc_scores, toxic_spans], ["score", "offences"]
        )

    @arrow_udf(
        "score double, offences array<struct<start: long, end: long, score: double>>"
    )
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(batch["text"])
                for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
            ]
        )

    return predict_udf(text_or_empty())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``offences`` for every row, without a shuffle.

    ``predicted`` is 1 if ``score >= threshold``. For those documents, ``offences`` lists the ``start``, ``end``
    (zero-based code point offsets, end exclusive) and ``score`` of each sentence with at least half the document's
    highest sentence score. Text that is null or has no words scores 0. Scores depend only on ``text``, so
    duplicate rows and null ids are scored normally, and other columns are ignored.
    """
    scored = docs.select(
        col("doc_id").cast("long"), _predict_toxicity(model, threshold).alias("verdict")
    )
    predicted = (col("verdict.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.offences"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.where(_predict_toxicity(model, threshold)["score"] < threshold)
