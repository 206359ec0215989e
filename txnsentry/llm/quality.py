"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few document-level features. Good prose clusters tightly, while
low-quality text deviates in many directions, which per-class covariances capture and a linear boundary does not.
All features are language-independent and need no word list.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, expr

from txnsentry.errors import InputError, require_columns
from txnsentry.kernels.blocks import as_list_array, as_matrix
from txnsentry.llm.rows import text_bytes
from txnsentry.sources import files

THRESHOLD = 0.3

# Sizes are transformed with log(1 + x) and ratios with arcsin(sqrt(x)) to stabilise their variances.
SIZE_FEATURES = ("words", "characters_per_word")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "stops",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_lines",
)
_N_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES)

# Pseudocounts for one extra line of plain words, so that short texts do not get extreme feature values.
_PLAIN_WORDS, _PLAIN_LETTERS = 10, 50

_LETTER, _CAPITAL, _DIGIT, _STOP, _SPACE, _SYMBOL = range(6)
# Punctuation used in ordinary prose; all other punctuation counts as symbols.
_PUNCTUATION = ".,;:?'\"()-’“”«»。，、"


def text_statistics(data: Column) -> Column:
    """Compute the transformed ``SIZE_FEATURES`` and ``RATIO_FEATURES`` of a UTF-8 binary column as an array."""

    @arrow_udf("array<double>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = np.array(
                [
                    _compute_text_statistics(
                        text.as_py().decode(errors="replace"), char_classes
                    )
                    for text in texts
                ]
            )
            sizes, ratios = np.hsplit(
                raw.reshape(-1, _N_STATISTICS), [len(SIZE_FEATURES)]
            )
            transformed = np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])
            yield as_list_array(transformed.ravel(), np.full(len(texts), _N_STATISTICS))

    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x10000)],
        np.uint8,
    )
    return compute_features(data)


@dataclass(frozen=True)
class QualityModel:
    """QDA classifier with a mean, inverse covariance Cholesky factor and constant term per class (bad, then good)."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.1,
    ) -> "QualityModel":
        """Fit on all rows of ``features_df`` (``doc_id``, ``statistics``) that have a ``quality`` in ``labels_df``.

        Only counts, sums and sums of products are collected to the driver. Each class covariance is blended with the
        pooled covariance by ``pooling``, then shrunk towards the overall variances by ``shrinkage``, so it is always
        positive definite. Labels that are null, not 0 or 1, conflicting or missing an id are ignored, and duplicates
        count once. If either class is absent, every text scores the smoothed prior of the good class (0.5 with no rows).
        """
        require_columns(labels_df.columns, ["doc_id", "quality"])
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise InputError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        counts, sums, products = _class_moments(features_df, labels_df)
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(np.zeros_like(sums), np.zeros_like(products), log_priors)

        means = sums / counts[:, None]
        scatter = products - sums[:, :, None] * means[:, None, :]
        overall_var = (
            np.diag(products.sum(axis=0)) / counts.sum()
            - (sums.sum(axis=0) / counts.sum()) ** 2
        )
        blended_cov = (1 - pooling) * scatter / counts[
            :, None, None
        ] + pooling * scatter.sum(axis=0) / counts.sum()
        factors = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov
            + shrinkage * np.diag(np.maximum(overall_var, 0.01))
        )
        half_log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        return cls(means, np.linalg.inv(factors), log_priors - half_log_determinants)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of the good class: the sigmoid of the difference in log density."""
        log_p_bad, log_p_good = [
            constant - 0.5 * (((features - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, constant in zip(
                self.means, self.whiteners, self.constants
            )
        ]
        return np.exp(-np.logaddexp(0, log_p_bad - log_p_good))

    def score(self, features: Column) -> Column:
        """Apply ``probabilities`` to a column produced by ``text_statistics``."""

        @arrow_udf("double")
        def predict_proba(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(as_matrix(batch)) if len(batch) else [], pa.float64()
            )

        return predict_proba(features)

    def keep_good(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``, without modifying or shuffling them.

        Null text is scored as empty. The score depends only on the text, so duplicates are all kept or all dropped.
        Texts are never truncated, and empty input gives an empty result.
        """
        require_columns(docs_df.columns, ["text"])
        return docs_df.filter(self.score(text_statistics(text_bytes())) >= threshold)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing one, to score later crawls without labels."""
        parameters = {name: values.tolist() for name, values in vars(self).items()}
        files.write_json(
            spark,
            f"{model_dir}/{files.MODEL_FILE}",
            {"statistics": SIZE_FEATURES + RATIO_FEATURES, **parameters},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityModel":
        """Load the model from ``model_dir``. Raise ``InputError`` if it was fitted on different features."""
        parameters = files.read_json(spark, f"{model_dir}/{files.MODEL_FILE}")
        if parameters.pop("statistics", None) != [*SIZE_FEATURES, *RATIO_FEATURES]:
            raise InputError(
                f"{model_dir} holds no quality model over the statistics {SIZE_FEATURES + RATIO_FEATURES}"
            )
        return cls(**{name: np.array(values) for name, values in parameters.items()})


def compute_document_statistics(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and text ``statistics``. Null text counts as empty; other columns are ignored."""
    require_columns(docs_df.columns, ["doc_id", "text"])
    return docs_df.select("doc_id", text_statistics(text_bytes()).alias("statistics"))


def _class_moments(
    features_df: DataFrame, labels_df: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-class counts, sums and sums of products as the moments of the features with a 1 prepended."""
    mean_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled_df = features_df.select("doc_id", "statistics").join(
        mean_labels_df.filter("quality IN (0, 1)"), "doc_id"
    )
    augmented_df = labelled_df.selectExpr(
        "int(quality) AS quality", "array_prepend(statistics, 1d) AS x"
    )
    grouped = augmented_df.selectExpr(
        "quality", "x", "posexplode(x) AS (place, factor)"
    ).groupBy("quality", "place")
    totals_df = grouped.agg(
        *[expr(f"sum(factor * x[{col_idx}])") for col_idx in range(_N_STATISTICS + 1)]
    )
    moments = np.zeros((2, _N_STATISTICS + 1, _N_STATISTICS + 1))
    for quality, row_idx, *row in totals_df.collect():
        moments[quality, row_idx] = row
    return moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:]


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION:
        return _STOP
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


def _compute_text_statistics(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.lower().split()
    code_units = np.frombuffer(text.encode("utf-16-le"), "<u2")
    lines = [line for line in text.splitlines() if line.strip()]
    class_counts = np.bincount(char_classes[code_units], minlength=_SYMBOL + 1).tolist()
    word_counts = Counter(words)
    n_words = len(words) + _PLAIN_WORDS
    n_visible = len(code_units) - class_counts[_SPACE] + _PLAIN_LETTERS
    return [
        n_words,
        n_visible / n_words,
        class_counts[_CAPITAL]
        / (class_counts[_CAPITAL] + class_counts[_LETTER] + _PLAIN_LETTERS),
        class_counts[_DIGIT] / n_visible,
        class_counts[_SYMBOL] / n_visible,
        class_counts[_STOP] / n_visible,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]
