"""Datasets for model training and scoring."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshire.ml.scaling import fit_min_max
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS
from tallyshire.plans.panel.features import (
    FEATURES,
    LABEL,
    select_model_columns,
    read_model_columns,
    select_labelled_rows,
)
from tallyshire.runtime import materialise


@dataclass(frozen=True)
class Splits:
    """Keys, features, label and ``split`` for rows that have revenue or are in the holdout year."""

    rows: DataFrame
    holdout_year: int

    def of(self, *splits: str) -> DataFrame:
        """Return rows in the given splits: "train", "test" or "unserved" (holdout, zero revenue)."""
        return self.rows.where(F.col("split").isin(*splits))

    def inhabited(self) -> DataFrame:
        """Return holdout-year rows with a positive population, regardless of revenue."""
        return self.rows.where(f"year = {self.holdout_year:d} AND global_total_pop > 0")


def split_by_year(
    features: DataFrame, holdout_year: int, earlier_only: bool = False
) -> Splits:
    """Hold out one year for testing. Training includes later years unless ``earlier_only`` is set."""
    year, revenue = F.col("year"), F.col(LABEL)
    is_holdout = year == holdout_year
    is_train = (revenue > 0) & (year < holdout_year if earlier_only else ~is_holdout)
    split = (
        F.when(is_train, "train")
        .when(revenue > 0, "test")
        .when(revenue == 0, "unserved")
    )
    df = (
        select_model_columns(features)
        .where(is_train | is_holdout)
        .withColumn("split", split)
    )
    return Splits(materialise(df), holdout_year)


def read_splits(spark: SparkSession, data_dir: str, holdout_year: int) -> Splits:
    """Read the market features from ``data_dir`` and apply `split_by_year`."""
    return split_by_year(read_model_columns(spark, data_dir), holdout_year)


def read_modeling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled dataset from ``data_dir`` without splitting it."""
    return materialise(select_labelled_rows(read_model_columns(spark, data_dir)))


def create_result_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small, possibly empty, DataFrame from local rows and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def minmax_scaled_features(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Min-max scale the labelled dataset's features and label using the training set's ranges."""
    splits = read_splits(spark, data_dir, holdout_year)
    numeric_cols = (*FEATURES, LABEL)
    df = splits.of("train", "test").select(*KEYS, "split", *numeric_cols)
    scaler = fit_min_max(splits.of("train"), numeric_cols)
    if scaler is None:
        return df.limit(0).withColumns(
            {name: F.col(name).cast("double") for name in numeric_cols}
        )
    return scaler.apply(df)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and revenue to check for collinearity.

    The correlation is null if either column is constant.
    """
    # Detect constant columns with min/max, since floating-point error can give a nonzero variance.
    pair_exprs = ", ".join(
        f"""named_struct('column_a', '{a}', 'column_b', '{b}', 'correlation',
            if(min({a}) < max({a}) AND min({b}) < max({b}),
               try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b})), NULL))"""
        for a, b in combinations(sorted((*FEATURES, LABEL)), 2)
    )
    df = select_labelled_rows(read_model_columns(spark, data_dir))
    return df.selectExpr(f"array({pair_exprs}) AS pairs").selectExpr("inline(pairs)")
