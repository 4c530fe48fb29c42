"""Spark ML pipeline equivalents of the linear models, for tools that expect a ``PipelineModel``."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression

from cabmeter.models.linear import NO_PENALTY, ModelSpec, Penalty

FEATURES_COLUMN = "feature_vector"
MAX_ITERATIONS = 300

_TOLERANCE = 1e-9


def build_feature_pipeline(spec: ModelSpec) -> Pipeline:
    """Build the pipeline for ``feature_vector``: one-hot encoded categories, then scaled numeric features.

    Null and unseen values go to the indexer's extra bucket, which the encoder drops, so they encode as all zeros.
    """
    index_cols = [f"{name}_index" for name in spec.categories]
    encoded_cols = [f"{name}_block" for name in spec.categories]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(spec.categories),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
            VectorAssembler(inputCols=list(spec.numbers), outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled_numbers"),
            VectorAssembler(
                inputCols=[*encoded_cols, "scaled_numbers"], outputCol=FEATURES_COLUMN
            ),
        ]
    )


def build_regression(
    spec: ModelSpec, penalty: Penalty = NO_PENALTY
) -> LinearRegression:
    """Build the regression on ``feature_vector``. Spark solves it in one pass, or iteratively with many features."""
    return LinearRegression(
        featuresCol=FEATURES_COLUMN,
        labelCol=spec.target,
        elasticNetParam=penalty.alpha,
        regParam=penalty.reg_param,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    )


def build_model_pipeline(spec: ModelSpec, penalty: Penalty = NO_PENALTY) -> Pipeline:
    """Combine feature encoding and regression in one pipeline, so the saved model can score raw rows."""
    return Pipeline(
        stages=[
            *build_feature_pipeline(spec).getStages(),
            build_regression(spec, penalty),
        ]
    )
