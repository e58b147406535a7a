"""Binary logistic regression on heavy-tailed features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.ml.layout import settle

# Light regularisation keeps the weights finite when the classes are perfectly separable.
REG_PARAM = 1e-3


def with_probability(
    df: DataFrame, training_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit on ``training_df`` and add the ``probability`` that the boolean ``label`` is true.

    If the training data has only one class, that class is predicted with certainty. If it is
    empty, the result is empty.
    """
    positive_rate = training_df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if positive_rate in (None, 0, 1):
        constant_df = df.withColumn("probability", F.lit(positive_rate).cast("double"))
        return constant_df.filter("probability IS NOT NULL")

    examples = settle(
        training_df.select(*features, F.col(label).cast("double").alias("label"))
    )
    model = LogisticRegression(regParam=REG_PARAM).fit(
        _with_log_vector(examples, features)
    )
    scored = model.transform(_with_log_vector(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_log_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a signed log-transformed ``features`` vector, since counts span orders of magnitude."""
    log_features = F.array(
        *(F.expr(f"sign({name}) * log1p(abs({name}))") for name in features)
    )
    return df.withColumn("features", array_to_vector(log_features))
