"""Shared training utilities: chronological splits, standardization and bag-of-words model fitting."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column
from railgauge.operators.quantiles import find_last_quantile_start
from railgauge.session import new_scratch_path

_EXAMPLES_PER_TASK = 100_000
_WORD_HASH_BUCKETS = 2**20
_UNLIMITED = 2**31 - 1


def find_holdout_start(examples: DataFrame, *order_by: str) -> Row | None:
    """Return the first sort key of the holdout set (the latest 20% of ``examples``, rounded down), or None if empty."""
    return find_last_quantile_start(examples, order_by, 5)


def held_out(examples: DataFrame, *order_by: str) -> Column:
    """Return a predicate that selects the latest 20% of ``examples``."""
    holdout_start = find_holdout_start(examples, *order_by)
    if holdout_start is None:
        return F.lit(False)
    return F.struct(*order_by) >= F.struct(
        *[F.lit(holdout_start[name]).alias(name) for name in order_by]
    )


def standardize_columns(
    df: DataFrame, columns: Sequence[str], weight: ColumnOrName | None = None
) -> dict[str, Column]:
    """Return a z-score expression per column, using the population standard deviation. Constant columns become 0."""
    weight = F.lit(1) if weight is None else column(weight)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    means = df.agg(
        *[
            F.when(F.min(name) < F.max(name), weighted_mean(F.col(name)))
            for name in columns
        ]
    ).first()
    centered = {
        name: F.col(name) - F.lit(mean).cast("double")
        for name, mean in zip(columns, means)
    }
    stddevs = df.agg(
        *[F.sqrt(weighted_mean(value * value)) for value in centered.values()]
    ).first()
    return {
        name: centered[name] / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(columns, stddevs)
    }


def tokens(*columns: str) -> Column:
    """Encode categorical columns as an array of ``name=value`` tokens. Null is treated as its own category."""
    return F.array(
        *[F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in columns]
    )


def hash_words(words: Column) -> Column:
    """Convert words to tokens by feature hashing, which bounds the model size without dropping any words."""
    buckets = F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), F.lit(_WORD_HASH_BUCKETS))
    )
    return F.array_distinct(buckets).cast("array<string>")


def ridge_regression(
    prior_examples: float, num_examples: int, label_stddev: float
) -> LinearRegression:
    """Create a ridge regression estimator with a penalty equivalent to ``prior_examples`` examples.

    MLlib divides the penalty by the label's standard deviation; multiplying by ``label_stddev`` cancels this out.
    """
    return LinearRegression(regParam=label_stddev * prior_examples / num_examples)


def fit_on_tokens(examples: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit ``estimator`` on a multi-hot encoding of the ``tokens`` column (categories and ``hash_words`` output)."""
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", binary=True, vocabSize=_UNLIMITED
    )
    vectorizer_model = vectorizer.fit(examples)
    model = _fit(estimator, vectorizer_model.transform(examples))
    return PipelineModel(
        [vectorizer_model, _detach_from_session(model, examples.sparkSession)]
    )


def fit_on_columns(
    examples: DataFrame, estimator: Estimator, columns: Sequence[str]
) -> Model:
    """Fit ``estimator`` on the numeric ``columns`` and return the fitted model."""
    return _fit(
        estimator,
        VectorAssembler(inputCols=list(columns), outputCol="features").transform(
            examples
        ),
    )


def _fit(estimator: Estimator, examples: DataFrame) -> Model:
    """Coalesce and fit, limiting task overhead since each iteration is a job. ``examples`` should be materialized."""
    return estimator.fit(examples.coalesce(1 + examples.count() // _EXAMPLES_PER_TASK))


def _detach_from_session(model: Model, spark: SparkSession) -> Model:
    """Return ``model`` without its SparkSession reference so it can be serialized for scoring tasks.

    A binary logistic regression's training summary references the session, which is not serializable once it has
    observed a metric. Saving and reloading the model preserves its coefficients and params but drops the summary.
    """
    if not isinstance(model, LogisticRegressionModel) or model.numClasses > 2:
        return model
    path = new_scratch_path(spark)
    model.save(path)
    return LogisticRegressionModel.load(path)
