"""Text quality classification, with one logistic regression per labelled fault.

Each text has shape features, which detect junk in any language, and term features: the words and word
prefixes that are significantly associated with a fault, or never occur without it. Spark extracts features
from the labelled sample and selects those terms. Tasks then fit partitions of bounded size, whose weights
are averaged (Mann et al., 2009), so only the model is collected to the driver, however long the texts are.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    map_keys,
    monotonically_increasing_id,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentide.functions.lstm import Adam
from tokentide.llm.common import bounded_sample, map_texts
from tokentide.operators.skew import materialize

# Uppercase letters, digits, common prose punctuation, and all other symbols.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES], float
)
PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
STEM_LENGTH = 4

# Smooth ratios as if each text had this many extra plain words, to avoid extreme values for very short texts.
SMOOTHING_WORDS = 4
SMOOTHING_BYTES = 6 * SMOOTHING_WORDS

# L2 penalties (Gaussian prior precision) on the weights of standardised shape features and of terms.
SHAPE_PENALTY = 0.3
TERM_PENALTY = 0.1
TRAINING_STEPS = 600
LEARNING_RATE = 0.1

# Examples are split into partitions with about this many candidate term occurrences each.
TERMS_PER_PARTITION = 500_000
FITTED_MODEL_SCHEMA = """bias double, shape_weights array<double>, lowest array<double>, highest array<double>,
    terms array<struct<term: string, weight: double, is_rare: boolean>>"""

# Number of leading hash bits that determine the bucket in which an example is ranked.
BUCKET_BITS = 8


def describe(text: bytes) -> tuple[list[float], Counter[str]]:
    """Return a text's shape features and term counts, taken over its distinct words and their prefixes."""
    words = (
        text.translate(PUNCTUATION_TO_SPACES).decode(errors="replace").lower().split()
    )
    distinct = set(words)
    ratios = (
        BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / (len(text) + SMOOTHING_BYTES)
    )
    repeated_word_ratio = sum(map(eq, words, words[1:])) / (
        len(words) + SMOOTHING_WORDS
    )
    lines = text.split(b"\n")
    repeated_line_ratio = (sum(map(len, lines)) - sum(map(len, set(lines)))) / (
        len(text) + SMOOTHING_BYTES
    )
    # Take square roots so that small ratios are as informative as large ones.
    shape = [
        *np.sqrt([*ratios, repeated_word_ratio, repeated_line_ratio]).tolist(),
        math.log(len(distinct) + 1),
    ]
    return shape, Counter(
        [
            *distinct,
            *[word[:STEM_LENGTH] for word in distinct if len(word) > STEM_LENGTH],
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression that clips shape features to the training `shape_range` to avoid extrapolating.

    Only the highest-scoring rare term in a text counts, since a long text contains many by chance.
    """

    bias: float
    shape_weights: np.ndarray
    term_weights: dict[str, float]
    shape_range: tuple = (-math.inf, math.inf)
    rare_weights: dict[str, float] = field(default_factory=dict)

    def probability(self, shape: list[float], terms: Counter[str]) -> float:
        def score_terms(weights: dict[str, float]) -> list[float]:
            return [
                weights[term] * math.sqrt(terms[term])
                for term in weights.keys() & terms.keys()
            ]

        term_score = math.fsum(score_terms(self.term_weights)) + max(
            score_terms(self.rare_weights), default=0.0
        )
        return float(
            _sigmoid(
                self.bias
                + self.shape_weights @ np.clip(shape, *self.shape_range)
                + term_score
            )
        )


@dataclass(frozen=True)
class QualityClassifier:
    """One logistic model per fault. `sound_share` is the fraction of training documents with no faults."""

    faults: dict[str, LogisticModel]
    sound_share: float

    def probabilities(self, text: Column | str) -> Column:
        """Return a map column of each fault's probability, scored on the full text."""

        def predict(content: bytes) -> list[tuple[str, float]]:
            shape, terms = describe(content)
            return [
                (name, model.probability(shape, terms))
                for name, model in self.faults.items()
            ]

        return map_texts(lambda: predict, text, "map<string, double>")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_weights: int = 2**17,
) -> QualityClassifier:
    """Fit on a seeded sample of at most `max_labels` rows of `labels`: a `doc_id` and a boolean column per fault.

    Duplicate texts count once, as faulty if any copy is labelled so. Null labels and texts are ignored.
    Each model is trained on the documents free of all earlier faults, so the fault-free probabilities
    can be multiplied. A fault is skipped unless those documents include both positive and negative examples.

    Every term seen only in faulty texts is used as a feature, however rare. A term that also occurs in other
    texts must be significantly associated with the fault, so a small sample may miss a word with harmless uses.
    Model size is bounded: after fitting, each fault keeps its `max_weights` highest-weighted terms.
    """
    fault_names = [name for name in labels.columns if name != "doc_id"]
    sample = bounded_sample(labels, max_labels, "doc_id").select(
        "doc_id", struct(*fault_names).alias("faults")
    )
    labelled = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(broadcast(sample), "doc_id")
    )
    merged_faults = struct(
        *[F.max(col("faults")[name]).alias(name) for name in fault_names]
    )
    features = map_texts(
        lambda: describe,
        "text",
        "struct<shape: array<double>, terms: map<string, int>>",
    )
    examples = (
        labelled.groupBy("text")
        .agg(merged_faults.alias("faults"))
        .select("faults", features.alias("described"))
    )
    examples = examples.select(
        monotonically_increasing_id().alias("id"), "faults", "described.*"
    )
    examples = materialize(examples, "examples")
    models, clean_fraction = {}, 1.0
    for name in fault_names:
        training_set = examples.withColumn("is_faulty", col("faults")[name]).dropna(
            subset="is_faulty"
        )
        n_examples, n_faulty = training_set.agg(
            F.count("*"), count_if("is_faulty")
        ).first()
        if 0 < n_faulty < n_examples:
            candidate_terms = materialize(
                _select_candidate_terms(training_set, n_examples, n_faulty), "terms"
            )
            models[name] = _average_models(
                _fit_partitions(training_set, candidate_terms, n_examples), max_weights
            )
            clean_fraction *= 1 - n_faulty / n_examples
            examples = examples.where(~col("faults")[name].eqNullSafe(True))
    return QualityClassifier(models, clean_fraction)


def _select_candidate_terms(
    examples: DataFrame, n_examples: int, n_faulty: int
) -> DataFrame:
    """Select the terms that are significantly associated with the fault (`is_telling`) or occur only with it.

    To rule out chance, a significant term's likelihood ratio must exceed 1 + the number of terms in all faulty texts.
    """
    counts = examples.select(
        "is_faulty", explode(map_keys("terms")).alias("term")
    ).groupBy("term")
    counts = counts.agg(
        count_if("is_faulty").alias("faulty"), F.count("*").alias("seen")
    )
    faulty_freq = col("faulty")
    doc_freq = col("seen")
    rate = n_faulty / n_examples

    def partial_llr(count: Column, expected: Column) -> Column:
        return coalesce(count * log(count / expected), lit(0.0))

    log_ratio = partial_llr(faulty_freq, doc_freq * rate) + partial_llr(
        doc_freq - faulty_freq, doc_freq * (1 - rate)
    )
    n_comparisons = examples.where("is_faulty").agg(F.sum(size("terms"))).first()[0]
    is_significant = (faulty_freq > doc_freq * rate) & (
        log_ratio > math.log(1 + n_comparisons)
    )
    return counts.where(is_significant | (faulty_freq == doc_freq)).select(
        "term", "seen", is_significant.alias("is_telling")
    )


def shuffle_within_classes(examples: DataFrame) -> DataFrame:
    """Add each example's 1-based pseudorandom rank within its class (`place`) and the class `size`.

    Classes are skewed, so examples are ranked within hash buckets and only the bucket counts are combined per class.
    """
    bucketed = examples.withColumn("draw", xxhash64("shape")).withColumn(
        "band", shiftright("draw", 64 - BUCKET_BITS)
    )
    class_window = Window.partitionBy("is_faulty")
    buckets = (
        bucketed.groupBy("is_faulty", "band")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(class_window.orderBy("band"))
                - col("count"),
                "size": F.sum("count").over(class_window),
            }
        )
    )
    rank = col("before") + row_number().over(
        Window.partitionBy("is_faulty", "band").orderBy("draw", "id")
    )
    return bucketed.join(broadcast(buckets), ["is_faulty", "band"]).select(
        *examples.columns, rank.alias("place"), "size"
    )


def _fit_partitions(
    examples: DataFrame, candidate_terms: DataFrame, n_examples: int
) -> DataFrame:
    """Fit one `FITTED_MODEL_SCHEMA` row per stratified partition, oversampling a class too small to cover them all."""
    n_partitions = min(
        1 + (candidate_terms.agg(F.sum("seen")).first()[0] or 0) // TERMS_PER_PARTITION,
        n_examples,
    )
    ranked = shuffle_within_classes(examples.select("id", "is_faulty", "shape"))
    oversampled = ranked.withColumn(
        "turn", explode(expr(f"sequence(place, greatest(size, {n_partitions}), size)"))
    )
    partitioned = oversampled.select(
        (col("turn") % n_partitions).alias("portion"), "id", "is_faulty", "shape"
    )
    partitioned = materialize(partitioned, "portions")
    occurrences = examples.select("id", explode("terms").alias("term", "count")).join(
        candidate_terms.drop("seen"), "term"
    )
    occurrences = materialize(
        occurrences.join(partitioned.select("id", "portion"), "id"), "occurrences"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(FITTED_MODEL_SCHEMA))

    def fit_partition(texts: pa.Table, terms: pa.Table) -> pa.Table:
        return pa.table([[field] for field in _fit(texts, terms)], schema=arrow_schema)

    cogrouped = partitioned.groupBy("portion").cogroup(occurrences.groupBy("portion"))
    return materialize(
        cogrouped.applyInArrow(fit_partition, FITTED_MODEL_SCHEMA), "fitted"
    )


def _average_models(models: DataFrame, max_weights: int) -> LogisticModel:
    """Average the per-partition models. A term's weight is averaged over the partitions that contain it."""
    bias, shape_weights, shape_mins, shape_maxes = map(
        np.array, zip(*models.drop("terms").collect(), strict=True)
    )
    terms = (
        models.select(inline("terms"))
        .groupBy("term", "is_rare")
        .agg(avg("weight").alias("weight"))
    )
    top_terms = (
        terms.where("weight > 0")
        .orderBy(desc("weight"), "term")
        .limit(max_weights)
        .collect()
    )
    significant, rare = (
        {term: weight for term, is_rare, weight in top_terms if is_rare == flag}
        for flag in (False, True)
    )
    shape_range = shape_mins.min(axis=0), shape_maxes.max(axis=0)
    return LogisticModel(
        bias.mean(), shape_weights.mean(axis=0), significant, shape_range, rare
    )


def _fit(examples: pa.Table, occurrences: pa.Table) -> tuple:
    """Maximise the penalised likelihood given each example's term `occurrences`, keeping term weights non-negative.

    Shape features and significant terms are fitted first, then rare terms are fitted to the residuals.
    In a joint fit, the many rare terms would overfit individual texts and take weight from the significant ones.
    Within each text, only the rare terms that explain the most residual across all texts are active.
    """
    labels = examples["is_faulty"].to_numpy().astype(float)
    shapes = pc.list_flatten(examples["shape"]).to_numpy().reshape(len(labels), -1)
    mean = shapes.mean(axis=0)
    scale = shapes.std(axis=0) + 0.01
    dense = np.column_stack([np.ones(len(labels)), (shapes - mean) / scale])
    terms = sorted(pc.unique(occurrences["term"]).to_pylist())
    row = pc.index_in(occurrences["id"], examples["id"]).to_numpy()
    column = (
        dense.shape[1]
        + pc.index_in(occurrences["term"], pa.array(terms, pa.string())).to_numpy()
    )
    values = np.sqrt(occurrences["count"].to_numpy())
    penalty = np.array(
        [0.0] + [SHAPE_PENALTY] * len(mean) + [TERM_PENALTY] * len(terms)
    )
    lower_bounds = np.array([-np.inf] * dense.shape[1] + [0.0] * len(terms))
    is_rare = np.zeros(len(penalty), bool)
    is_rare[column] = ~occurrences["is_telling"].to_numpy()

    def compute_errors(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        log_odds = dense @ weights[: dense.shape[1]] + np.bincount(
            row, values * weights[column], len(labels)
        )
        return _sigmoid(log_odds) - labels

    def optimize(
        weights: np.ndarray, is_trainable: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        state = Adam.start(weights)
        for step in range(TRAINING_STEPS):
            errors = compute_errors(state.weights, values)
            gradient = (
                np.bincount(column, values * errors[row], len(weights))
                + penalty * state.weights
            )
            gradient[: dense.shape[1]] += errors @ dense
            state = state.step(
                is_trainable * gradient / len(labels),
                LEARNING_RATE * (1 - step / TRAINING_STEPS),
            )
            np.maximum(state.weights, lower_bounds, out=state.weights)
        return state.weights

    weights = optimize(np.zeros(len(penalty)), ~is_rare, values)
    gains = is_rare * np.bincount(
        column, -values * compute_errors(weights, values)[row], len(weights)
    )
    max_gains = np.zeros(len(labels))
    np.maximum.at(max_gains, row, gains[column])
    weights = optimize(
        weights,
        is_rare,
        values * (~is_rare[column] | np.isclose(gains[column], max_gains[row], atol=0)),
    )
    bias, shape_weights, term_weights = np.split(weights, [1, dense.shape[1]])
    shape_weights = shape_weights / scale
    term_rows = list(
        zip(
            terms,
            term_weights.tolist(),
            is_rare[dense.shape[1] :].tolist(),
            strict=True,
        )
    )
    return (
        bias.item() - shape_weights @ mean,
        shape_weights,
        shapes.min(axis=0),
        shapes.max(axis=0),
        term_rows,
    )
