"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Text that resembles
toxic text compresses to fewer bytes with the first than with the second; the difference is its
compression *gain*. Most words in a toxic document are non-toxic and would dilute the signal, so:

- the toxic dictionary contains only the words that distinguish toxic documents;
- each word is compressed as its own frame, and a sliding window's features count the frames that
  gain at least 1, 2, ... 6 bytes. Each text takes the maximum counts over all its windows, so a
  toxic passage is detected regardless of text length.

A logistic regression over all labelled documents calibrates these features into one probability.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.llm.frames import (
    bounded_sample,
    checkpoint_and_cleanup,
    with_group_aggregates,
)
from airtide.llm.texts import (
    WordCache,
    flatten_bytes,
    folded_words,
    to_list_array,
    map_texts,
)

GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 6)

_COMPRESSION_LEVEL = 5
_SLICE_BYTES = 2 << 20
_MAX_ENTRY_BYTES = 64
_MIN_ENRICHMENT = 10
_PRIOR_WORDS = 20
_L2_PENALTY = 0.05
_CALIBRATION_ROWS_PER_TASK = 200_000
# Pad each frame: Zstandard stores tiny inputs uncompressed and skips matching near the input's end.
_BEFORE, _AFTER = b"\0" * 16 + b" ", b"\1" * 24


@dataclass(frozen=True)
class ToxicitySpec:
    """Training settings. Dictionaries use at most ``training_documents`` labelled documents per
    class and hold at most ``dictionary_words`` words each. ``window_words`` is the window size.
    """

    training_documents: int = 5_000
    dictionary_words: int = 20_000
    window_words: int = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic compression dictionaries, with a fitted weight per gain threshold."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0,) * len(GAIN_THRESHOLDS)

    def evidence(self, text: Column | str) -> Column:
        """Compute the log-scaled peak window density of words that meet each gain threshold."""
        scorer = _CompressionGainScorer(self.toxic, self.ordinary, self.window_words)
        return map_texts(scorer, text, "array<double>", _SLICE_BYTES)

    def probability(self, features: Column) -> Column:
        """Convert the features from ``evidence`` to a calibrated toxicity probability."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, spec: ToxicitySpec = ToxicitySpec()
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Calibration computes features for every text, so each row's ``doc_id``, ``score`` and
    ``predicted`` are returned with the model. Label rows containing a null are ignored, and
    conflicting labels resolve to toxic. If either class is missing, every text scores 0.01
    (0.99 if all labels are toxic).
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = checkpoint_and_cleanup(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    dictionaries = _train_dictionaries(docs, labels, spec)
    features = ToxicityModel(*dictionaries, spec.window_words).evidence("text")
    featurized = checkpoint_and_cleanup(
        docs.select("doc_id", features.alias("evidence"))
    )
    calibration = _calibrate(featurized.join(labels, "doc_id"))
    model = ToxicityModel(*dictionaries, spec.window_words, *calibration)
    scored = featurized.select(
        "doc_id", model.probability(F.col("evidence")).alias("score")
    )
    return model, _with_prediction(scored)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on ``text``, which is read in full. Null, empty or wordless text is
    scored with all-zero features. All rows are kept regardless of id, and duplicates get the same
    score. Existing ``score`` and ``predicted`` columns are overwritten; other columns pass through.
    Empty input produces empty output.
    """
    featurized = docs.withColumn("score", model.evidence("text"))
    return _with_prediction(
        featurized.withColumn("score", model.probability(F.col("score")))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 0").select("row.*")


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _train_dictionaries(
    docs: DataFrame, labels: DataFrame, spec: ToxicitySpec
) -> tuple[bytes, bytes]:
    """Build disjoint dictionaries of toxic marker words and the most frequent non-toxic words."""
    toxic_labels, non_toxic_labels = (
        bounded_sample(labels.filter(F.col("label") == label), spec.training_documents)
        for label in (1, 0)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(toxic_labels.union(non_toxic_labels)), "doc_id"
    )
    texts = checkpoint_and_cleanup(sample.select("label", "text").distinct())
    words = map_texts(folded_words, "text", "array<binary>").alias("words")
    word = F.explode(F.array_distinct(F.col("words").cast("array<string>"))).alias(
        "word"
    )

    def explode_words(texts: DataFrame) -> DataFrame:
        tokenized = texts.select("label", F.xxhash64("text").alias("text_key"), words)
        doc_words = tokenized.select("label", "text_key", word)
        return doc_words.filter(F.octet_length("word") <= _MAX_ENTRY_BYTES)

    class_counts = [
        F.sum("label").alias("toxic"),
        F.sum(1 - F.col("label")).alias("ordinary"),
    ]
    doc_freqs = checkpoint_and_cleanup(
        explode_words(texts).groupBy("word").agg(*class_counts)
    )
    marker_weights = _find_marker_words(
        explode_words(texts.filter("label = 1")), doc_freqs
    )
    common_weights = doc_freqs.filter("ordinary > 0").select(
        "word", F.col("ordinary").alias("weight")
    )
    marker_words = _top_weighted_words(marker_weights, spec.dictionary_words)
    marker_set = set(marker_words)
    common_words = [
        word
        for word in _top_weighted_words(common_weights, spec.dictionary_words)
        if word not in marker_set
    ]
    # Put the highest-weighted words last, since matches near the end of a dictionary are cheapest.
    return tuple(
        f" {''.join(words[::-1])}".encode() for words in (marker_words, common_words)
    )


def _find_marker_words(toxic_doc_words: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Find words significantly enriched in toxic documents, correcting for multiple comparisons.

    Each toxic document splits a weight of 1 evenly among its marker words. This keeps the many rare
    words of a text that merely has several near-duplicates below the weight cutoff.
    """
    toxic_count = F.col("toxic")
    non_toxic_count = F.col("ordinary")
    totals = doc_freqs.agg(
        F.sum(toxic_count), F.sum(non_toxic_count), F.count_if(toxic_count > 0)
    ).first()
    toxic_total, non_toxic_total, n_candidates = (total or 1 for total in totals)

    def log_likelihood_term(count: Column, total: int) -> Column:
        expected = (toxic_count + non_toxic_count) * (
            total / (toxic_total + non_toxic_total)
        )
        return F.coalesce(count * F.log(count / expected), F.lit(0.0))

    log_ratio = log_likelihood_term(toxic_count, toxic_total) + log_likelihood_term(
        non_toxic_count, non_toxic_total
    )
    is_enriched = (
        toxic_count / toxic_total > _MIN_ENRICHMENT * non_toxic_count / non_toxic_total
    )
    markers = doc_freqs.filter(is_enriched & (log_ratio > math.log(n_candidates) - 2))
    doc_markers = checkpoint_and_cleanup(
        toxic_doc_words.join(markers, "word", "left_semi")
    )
    marker_counts = with_group_aggregates(
        doc_markers, ["text_key"], [F.count("*").alias("marks")], ["word"]
    )
    weight = F.round(F.sum(1 / F.col("marks")), 6).alias("weight")
    return marker_counts.groupBy("word").agg(weight).filter("weight >= 1")


def _top_weighted_words(words: DataFrame, limit: int) -> list[str]:
    return [
        row.word
        for row in words.orderBy(F.desc("weight"), "word").limit(limit).collect()
    ]


def _calibrate(labelled: DataFrame) -> tuple[float, tuple[float, ...]]:
    training_data = checkpoint_and_cleanup(
        labelled.select("label", array_to_vector(F.col("evidence")).alias("features"))
    )
    n_rows, n_toxic = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_rows):
        return math.log(99) * (1 if n_toxic else -1), (0.0,) * len(GAIN_THRESHOLDS)
    estimator = LogisticRegression(regParam=_L2_PENALTY / n_rows, standardization=False)
    model = estimator.fit(
        training_data.coalesce(math.ceil(n_rows / _CALIBRATION_ROWS_PER_TASK))
    )
    return model.intercept, tuple(model.coefficients.toArray().tolist())


class _CompressionGainScorer:
    """Compute gain features. Compressors are created lazily in the task; word gains are cached."""

    def __init__(
        self, toxic_dictionary: bytes, non_toxic_dictionary: bytes, window_words: int
    ):
        self._contents = (toxic_dictionary, non_toxic_dictionary)
        self._window_words = window_words

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = folded_words(texts)
        gains = self._memo(words.values).to_numpy()
        offsets = words.offsets.to_numpy()
        lengths = np.diff(offsets)
        non_empty = np.flatnonzero(lengths)
        window_ends = np.arange(len(gains)) + self._window_words
        window_ends = np.minimum(window_ends, np.repeat(offsets[1:], lengths))
        max_counts = np.zeros((len(lengths), len(GAIN_THRESHOLDS)))
        prefix_sums = np.zeros(len(gains) + 1, np.int32)
        for column, threshold in zip(max_counts.T, GAIN_THRESHOLDS):
            np.cumsum(gains >= threshold, dtype=np.int32, out=prefix_sums[1:])
            column[non_empty] = np.maximum.reduceat(
                prefix_sums[window_ends] - prefix_sums[:-1], offsets[non_empty]
            )
        densities = (
            max_counts
            / (np.minimum(lengths, self._window_words) + _PRIOR_WORDS)[:, None]
        )
        features = np.log1p(100 * densities).reshape(-1)
        return to_list_array(len(GAIN_THRESHOLDS) * np.arange(len(offsets)), features)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._gains)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_make_compressor(content) for content in self._contents]

    def _gains(self, words: pa.Array) -> pa.Array:
        """Return the bytes saved per word by the toxic dictionary, clipped to [0, max threshold]."""
        compress_toxic, compress_non_toxic = (
            compressor.compress for compressor in self._compressors
        )
        data, offsets = flatten_bytes(words)
        data, offsets = data.tobytes(), offsets.tolist()
        frame_overhead = len(compress_toxic(_BEFORE + _AFTER))
        gains = np.zeros(len(words), np.int8)
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            frame = _BEFORE + data[start:end] + _AFTER
            # If the toxic dictionary doesn't shrink the word, its gain cannot be positive.
            if (
                toxic_size := len(compress_toxic(frame))
            ) < frame_overhead + end - start:
                gains[i] = min(
                    max(len(compress_non_toxic(frame)) - toxic_size, 0),
                    GAIN_THRESHOLDS[-1],
                )
        return pa.array(gains)


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Zstandard never indexes the last bytes of a dictionary, so pad it to keep all words matchable.
    content += b"\2" * 8
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(content),
        source_size=64,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
