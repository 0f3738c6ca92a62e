"""Random forest regression on numeric and high-cardinality categorical features, reproducible on any cluster."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.money import finite
from lakewright.operators.joins import join_dimension
from lakewright.runtime.filesystem import Folder
from lakewright.runtime.scratch import materialize

_NUM_FOLDS = 5
_ALL_FOLDS = -1
_ROWS_PER_TASK, _FEWEST_TASKS = 200_000, 8
# Lower than any real value, so that a single split isolates missing values.
_MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class ForestSpec:
    """Model columns and hyperparameters. ``label`` holds integers; for 0/1 labels, predictions are probabilities.

    ``smoothing`` is the weight, in rows, of the global mean in each target encoding. With
    ``bagging``, each tree is trained on its own bootstrap sample.
    """

    row_id: str
    label: str
    categories: Sequence[str]
    numbers: Sequence[str]
    trees: int = 12
    depth: int = 7
    smoothing: float = 1.0
    bagging: bool = True
    seed: int = 7


def _fold(spec: ForestSpec) -> Column:
    return F.pmod(F.xxhash64(spec.row_id), F.lit(_NUM_FOLDS)).cast("int")


def _compute_target_encodings(
    train_df: DataFrame, spec: ForestSpec, global_mean: float
) -> DataFrame:
    """Compute the smoothed mean label per category value, both over all rows and out-of-fold."""
    fold_stats_df = (
        train_df.withColumn("_fold", _fold(spec))
        .unpivot(["_fold", spec.label], list(spec.categories), "category", "value")
        .dropna(subset="value")
        .groupBy("category", "value", "_fold")
        .agg(F.sum(spec.label).alias("total"), F.count("*").alias("rows"))
    )
    category_window = Window.partitionBy("category", "value")
    totals_df = fold_stats_df.withColumns(
        {
            "all_total": F.sum("total").over(category_window)
            + global_mean * spec.smoothing,
            "all_rows": F.sum("rows").over(category_window) + spec.smoothing,
            "is_first": F.col("_fold") == F.min("_fold").over(category_window),
        }
    )
    out_of_fold_sql = "_fold, (all_total - total) / (all_rows - rows)"
    all_folds_sql = f"{_ALL_FOLDS}, IF(is_first, all_total / all_rows, NULL)"
    return totals_df.selectExpr(
        "category",
        "value",
        f"stack(2, {out_of_fold_sql}, {all_folds_sql}) AS (_fold, mean)",
    ).dropna()


@dataclass(frozen=True)
class Forest:
    """A fitted random forest with target-encoded categorical features.

    Training rows use out-of-fold encodings to prevent target leakage. The encodings are kept in a
    DataFrame and joined, so cardinality can be as high as the row count.
    """

    spec: ForestSpec
    training_rows: int
    mean: float
    category_means: DataFrame
    trees: RandomForestRegressionModel | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, spec: ForestSpec) -> "Forest | None":
        """Fit a model on fully labelled rows, which should be materialized. Return None for empty input."""
        row_count, label_sum = train_df.agg(F.count("*"), F.sum(spec.label)).first()
        if not row_count:
            return None
        model = cls(
            spec,
            row_count,
            label_sum / row_count,
            materialize(
                _compute_target_encodings(train_df, spec, label_sum / row_count)
            ),
        )
        # Bagging samples per partition, so partitioning and row order must depend only on the data.
        features_df = (
            model._with_features(train_df, _fold(spec))
            .repartition(
                max(math.ceil(row_count / _ROWS_PER_TASK), _FEWEST_TASKS), spec.row_id
            )
            .sortWithinPartitions(spec.row_id)
        )
        regressor = RandomForestRegressor(
            labelCol=spec.label,
            numTrees=spec.trees,
            maxDepth=spec.depth,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.6",
            bootstrap=spec.bagging,
            seed=spec.seed,
        )
        # Centre labels on the rounded mean, so that a tree with an empty bootstrap sample predicts that baseline.
        centred_label = (F.col(spec.label) - round(model.mean)).alias(spec.label)
        return replace(
            model, trees=regressor.fit(features_df.select("features", centred_label))
        )

    def _with_features(self, df: DataFrame, fold: Column) -> DataFrame:
        spec = self.spec
        encoded_df = df.withColumn("_fold", fold)
        for name in spec.categories:
            means_df = self.category_means.filter(F.col("category") == name)
            means_df = means_df.select(
                F.col("value").alias(name),
                "_fold",
                F.col("mean").alias(f"_mean_{name}"),
            )
            encoded_df = join_dimension(
                encoded_df, means_df, [name, "_fold"], [spec.row_id]
            )
        features = [
            F.coalesce(f"_mean_{name}", F.lit(self.mean)) for name in spec.categories
        ]
        features += [
            F.coalesce(finite(F.col(name).cast("double")), F.lit(_MISSING_SENTINEL))
            for name in spec.numbers
        ]
        return encoded_df.select(
            *df.columns, array_to_vector(F.array(*features)).alias("features")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which lies within the range of the training labels."""
        centred_predictions_df = self.trees.transform(
            self._with_features(df, F.lit(_ALL_FOLDS))
        ).drop("features")
        return centred_predictions_df.withColumn(
            "prediction", F.col("prediction") + round(self.mean)
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        folder = Folder(self.category_means.sparkSession, path)
        self.category_means.write.parquet(folder / "category_means")
        self.trees.save(folder / "trees")
        folder.write_json(
            "forest.json",
            {"spec": asdict(self.spec), "rows": self.training_rows, "mean": self.mean},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        folder = Folder(spark, path)
        metadata = folder.read_json("forest.json")
        means_df = spark.read.parquet(folder / "category_means")
        trees = RandomForestRegressionModel.load(folder / "trees")
        return cls(
            ForestSpec(**metadata["spec"]),
            metadata["rows"],
            metadata["mean"],
            means_df,
            trees,
        )
