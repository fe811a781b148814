"""Impute missing heights, types and construction years with Spark ML.

The models are additive. Their features are footprint shape, location, the non-target attributes, and
nearby training labels at several scales. Labelled buildings with a ``fid`` divisible by five are held out
for testing, and a building's features exclude its own label to avoid leakage. No randomness is used.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth import storage, tables
from plinth.functions.values import centre
from plinth.operators.features import usable
from plinth.operators.groups import join_group_values
from plinth.plans.quality import PLAUSIBILITY_RULES
from plinth.session import (
    resolve_output_folder,
    scoped_shuffle_partitions,
    stored,
    stored_with,
    task_count,
)

CELL_METRES = 16
# Neighbourhoods are squares of 2^bits cells per side, some offset by half a side. Each is confined to
# one square of the largest size, which bounds the window partition size.
NEIGHBOURHOODS = ((1, 0), (1, 1), (2, 2), (3, 0), (5, 16), (8, 0))
AREA_KNOTS = (20, 35, 50, 70, 110, 160, 220, 320, 600)
POINT_COUNTS = (4, 5, 6, 7, 9, 12)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A target attribute, with SQL expressions to transform its label and inverse-transform ``prediction``."""

    attribute: str
    learned: str
    predicted: str
    prior: float
    is_class: bool = False


HEIGHT = Target(
    "height", "ln(height)", "exp(greatest(-2, least(ln(500), prediction)))", prior=2.0
)
YEAR = Target(
    "age",
    "(age - 1960) / 50",
    "int(greatest(1000, least(2026, round(1960 + 50 * prediction))))",
    prior=0.0,
)
TYPE = Target(
    "type",
    "double(type = 'residential')",
    "if(prediction >= 0.5, 'residential', 'non-residential')",
    prior=0.5,
    is_class=True,
)
TARGETS = (HEIGHT, YEAR, TYPE)


def build_model_inputs(buildings: DataFrame, target: Target) -> DataFrame:
    """Return ``role``, ``label`` and ``inputs`` per usable building, plus the transformed label ``y`` on training rows."""
    has_valid_label = PLAUSIBILITY_RULES[target.attribute]
    df = usable(buildings, "area", "perimeter", "n_points", "n_polygons", "n_holes")
    df = df.withColumns(
        {f"cell_{axis}": F.floor(centre(axis) / CELL_METRES) for axis in "xy"}
    ).selectExpr(
        "fid",
        "cell_x",
        "cell_y",
        f"if({has_valid_label}, {target.attribute}, NULL) AS label",
        f"if({has_valid_label}, if(fid % 5 = 0, 'test', 'train'), 'fill') AS role",
        f"if(role = 'train', {target.learned}, NULL) AS y",
        f"array({', '.join(f'double({expr})' for expr in _building_input_exprs(target))}) AS own_inputs",
    )
    df, metrics = stored_with(df, n_rows=F.count("*"))
    with scoped_shuffle_partitions(df.sparkSession, metrics["n_rows"]):
        return stored(_with_neighbourhood_inputs(df))


def _with_neighbourhood_inputs(df: DataFrame) -> DataFrame:
    """Extend ``own_inputs`` with leave-one-out training label statistics and building density per neighbourhood."""
    cells = df.groupBy("cell_x", "cell_y").agg(
        F.sum("y").alias("total"), F.count("y").alias("n"), F.count("*").alias("all")
    )
    district_exprs = [
        f"cell_{axis} >> {NEIGHBOURHOODS[-1][0]} AS district_{axis}" for axis in "xy"
    ]
    cells = cells.selectExpr("*", *district_exprs).repartition(
        task_count(df.sparkSession), "district_x", "district_y"
    )

    sum_exprs, feature_exprs = [], []
    for k, (bits, offset) in enumerate(NEIGHBOURHOODS):
        partition_keys = f"district_x, district_y, (cell_x + {offset}) >> {bits}, (cell_y + {offset}) >> {bits}"
        sum_exprs += [
            f"sum({name}) OVER (PARTITION BY {partition_keys}) AS {name}_{k}"
            for name in ("total", "n", "all")
        ]
        neighbour_count = f"(n_{k} - int(y IS NOT NULL))"
        smoothed_mean = (
            f"(coalesce(total_{k}, 0) - coalesce(y, 0)) / ({neighbour_count} + 1)"
        )
        feature_exprs += [smoothed_mean, f"1 / ({neighbour_count} + 1)", f"ln(all_{k})"]
    enriched_df = join_group_values(
        df, cells.selectExpr("cell_x", "cell_y", *sum_exprs), ["cell_x", "cell_y"]
    )
    inputs_expr = f"concat(own_inputs, array({', '.join(feature_exprs)})) AS inputs"
    return enriched_df.selectExpr("fid", "role", "label", "y", inputs_expr)


def train(inputs: DataFrame, target: Target, model_path: str) -> None:
    """Fit a model to the training rows and save it."""
    if target.is_class:
        estimator = LogisticRegression(
            labelCol="y", family="binomial", regParam=1e-3, maxIter=15
        )
    else:
        estimator = LinearRegression(labelCol="y", solver="normal", regParam=1e-3)
    train_df = inputs.filter("role = 'train'").select(
        "y", array_to_vector(F.col("inputs")).alias("features")
    )
    estimator.fit(train_df).save(model_path)


def score(inputs: DataFrame, target: Target, model_path: str | None) -> DataFrame:
    """Apply a saved model and return ``fid``, ``role``, ``label``, ``prediction`` and ``predicted``.

    For classification, ``prediction`` is the positive-class probability. If ``model_path`` is None,
    all predictions fall back to the target's prior.
    """
    if model_path is None:
        scored = inputs.withColumn("prediction", F.lit(target.prior))
    else:
        model = (
            LogisticRegressionModel if target.is_class else LinearRegressionModel
        ).load(model_path)
        scored = model.transform(
            inputs.withColumn("features", array_to_vector(F.col("inputs")))
        )
        if target.is_class:
            scored = scored.withColumn(
                "prediction", vector_to_array(F.col("probability"))[1]
            )
    # Floating-point sums vary slightly between runs; round to keep results reproducible.
    scored = scored.withColumn("prediction", F.round("prediction", 5))
    return scored.selectExpr(
        "fid", "role", "label", "prediction", f"{target.predicted} AS predicted"
    )


def score_with_saved_model(
    buildings: DataFrame, target: Target, output: str
) -> DataFrame:
    """Score new buildings with the model that ``train_and_score`` saved in ``output``."""
    return score(
        build_model_inputs(buildings, target),
        target,
        f"{output}/{target.attribute}/model",
    )


def evaluate_on_test_set(scored: DataFrame, target: Target) -> dict:
    """Return the test set's row count and its ROC AUC (classification) or mean absolute error (regression)."""
    test_df = scored.filter("role = 'test'")
    if not target.is_class:
        mae = F.expr("avg(abs(predicted - label)) AS mean_absolute_error")
        return test_df.agg(F.count("*").alias("n_test"), mae).first().asDict()
    test_df = test_df.withColumnRenamed("label", target.attribute).withColumn(
        "y", F.expr(target.learned)
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="y"
    )
    n_test = test_df.count()
    return {
        "n_test": n_test,
        "area_under_roc": evaluator.evaluate(test_df) if n_test else None,
    }


def train_and_score(buildings: DataFrame, target: Target, output: str) -> DataFrame:
    """Train, score all buildings, and publish the model and its ``test_report.json`` in ``output/<attribute>``."""
    inputs = build_model_inputs(buildings, target)
    if inputs.filter("role = 'train'").isEmpty():
        _log.warning(
            "no building has a %s to learn from; all get the same guess",
            target.attribute,
        )
        return score(inputs, target, None)
    with storage.staged(f"{output}/{target.attribute}", replace_depth=0) as staging_dir:
        train(inputs, target, f"{staging_dir}/model")
        scored = stored(score(inputs, target, f"{staging_dir}/model"))
        report = evaluate_on_test_set(scored, target)
        storage.write_bytes(
            f"{staging_dir}/test_report.json", json.dumps(report).encode()
        )
    _log.info("test of the %s model: %s", target.attribute, report)
    return scored


def predict_height(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the height of each usable building, so that those with a missing height can still be extruded."""
    return train_and_score(
        tables.buildings(spark, data_dir), HEIGHT, resolve_output_folder(spark, output)
    ).drop("prediction")


def predict_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each usable building is residential."""
    scored = train_and_score(
        tables.buildings(spark, data_dir), TYPE, resolve_output_folder(spark, output)
    )
    return scored.withColumnRenamed("prediction", "p_residential")


def predict_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the construction year of each usable building, including in countries that do not publish it."""
    return train_and_score(
        tables.buildings(spark, data_dir), YEAR, resolve_output_folder(spark, output)
    ).drop("prediction")


def _building_input_exprs(target: Target) -> list[str]:
    """Return SQL expressions for the per-building features: shape, location and non-target attributes."""
    clamped_area = "greatest(1, least(1e6d, area))"
    feature_exprs = [
        f"ln(greatest({clamped_area} / {knot}, 1))" for knot in (1, *AREA_KNOTS)
    ]
    feature_exprs += [f"n_points <= {count}" for count in POINT_COUNTS]
    feature_exprs += [
        "n_polygons > 1",
        "n_holes > 0",
        f"least(perimeter / sqrt({clamped_area}), 10)",
    ]
    feature_exprs += [
        f"greatest(0, least(8, cell_{axis} * {CELL_METRES}e-6d))" for axis in "xy"
    ]
    for other_target in TARGETS:
        if other_target != target:
            is_valid = PLAUSIBILITY_RULES[other_target.attribute]
            feature_exprs += [
                f"if({is_valid}, 1, 0)",
                f"if({is_valid}, {other_target.learned}, 0)",
            ]
    return feature_exprs
