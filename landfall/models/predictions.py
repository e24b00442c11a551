"""Models that predict a visitor's visa type and length of stay from their other attributes.

All features are coarse categories, so the training set aggregates to far fewer weighted profiles.
Only that aggregation and the scoring process every visitor.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.codes import VISA_TYPES
from landfall.functions.numbers import truncate_to_int
from landfall.insights.stays import STAY_DAYS
from landfall.insights.visitors import AGE_EXPR, AGE_COLUMNS
from landfall.models.additive import fit_linear, fit_multinomial
from landfall.plans.arrivals import transform_reports
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

# Labelled ids divisible by this value are held out as the test set.
TEST_SPLIT_MODULUS = 5

VISA_FEATURES = ("citizenship", "mode", "age_band", "month", "weekday", "stay_band")
STAY_FEATURES = ("citizenship", "mode", "age_band", "visa")

_PROBABILITY_COLUMNS = {label: f"p_{label.lower()}" for label in VISA_TYPES.values()}

VISA_PREDICTIONS = TableLayout(
    "visa_type_predictions",
    {
        "immigration_id": "bigint",
        "split": "string",
        "visa_type": "string",
        "predicted_type": "string",
        **dict.fromkeys(_PROBABILITY_COLUMNS.values(), "double"),
    },
)

STAY_PREDICTIONS = TableLayout(
    "stay_length_predictions",
    {
        "immigration_id": "bigint",
        "split": "string",
        "stay_days": "int",
        "predicted_days": "double",
    },
)


def build_visitor_features(raw_df: DataFrame) -> DataFrame:
    """Build one feature row per id, with the `visa` and `stay_days` labels where known.

    Each feature is the minimum across the id's reports, so one label cannot leak into another.
    """
    visa_codes = ", ".join(map(str, VISA_TYPES))
    visitors = (
        transform_reports(raw_df, "i94mode", "i94visa", *AGE_COLUMNS)
        .groupBy("immigration_id")
        .agg(
            F.min("country_of_citizenship").alias("citizenship"),
            F.min(truncate_to_int(F.col("i94mode"))).alias("mode"),
            F.min("month").alias("month"),
            F.expr(f"min({AGE_EXPR}) DIV 4 AS age_band"),
            F.expr(
                f"int(min(i94visa) FILTER (WHERE i94visa IN ({visa_codes}))) AS visa"
            ),
            F.min("arrival_date").alias("first_day"),
            F.max("departure_date").alias("last_day"),
        )
    )
    return visitors.selectExpr(
        "* EXCEPT (first_day, last_day)",
        "dayofweek(first_day) AS weekday",
        f"{STAY_DAYS} AS stay_days",
        f"int(log2({STAY_DAYS} + 1)) AS stay_band",
    )


def classify_visa_types(visitors: DataFrame) -> DataFrame:
    """Predict each visitor's visa type probabilities with multinomial logistic regression."""
    visitors = _train_test_split(visitors, "visa", VISA_FEATURES)
    profiles = (
        visitors.filter("split = 'train'")
        .groupBy(*VISA_FEATURES, F.expr("double(visa - 1) AS label"))
        .agg(F.count("*").alias("weight"))
    )
    model = fit_multinomial(profiles, VISA_FEATURES, classes=len(VISA_TYPES))
    score_cols = list(_PROBABILITY_COLUMNS.values())
    exp_scores = model.with_scores(visitors, score_cols).withColumns(
        {name: F.exp(name) for name in score_cols}
    )
    labels = ", ".join(f"'{label}'" for label in _PROBABILITY_COLUMNS)
    argmax_cases = " ".join(
        f"WHEN {name} THEN '{label}'" for label, name in _PROBABILITY_COLUMNS.items()
    )
    return exp_scores.selectExpr(
        "immigration_id",
        "split",
        f"elt(visa, {labels}) AS visa_type",
        f"CASE greatest({', '.join(score_cols)}) {argmax_cases} END AS predicted_type",
        *(f"{name} / ({' + '.join(score_cols)}) AS {name}" for name in score_cols),
    )


def compute_visa_log_loss(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean test log loss for the model and a baseline of training class frequencies."""
    cases = " ".join(
        f"WHEN '{label}' THEN {name}" for label, name in _PROBABILITY_COLUMNS.items()
    )
    class_stats = predictions.groupBy("visa_type").agg(
        F.expr("count_if(split = 'train') AS trained"),
        F.expr("count_if(split = 'test') AS tested"),
        F.expr(
            f"sum(-ln(CASE visa_type {cases} END)) FILTER (WHERE split = 'test') AS loss"
        ),
    )
    losses = class_stats.selectExpr(
        "try_divide(sum(loss), sum(tested)) AS model_log_loss",
        "ln(sum(trained)) - try_divide(sum(tested * ln(trained)), sum(tested)) baseline_log_loss",
    )
    return losses.first().asDict()


def predict_visa_type(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Train a visa type classifier on visitor attributes and write a prediction for every id.

    Writes the test losses of the model and the baseline to the run log.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(VISA_PREDICTIONS)
    visitors = build_visitor_features(read_source(spark, sources, RAW_ARRIVALS))
    table.overwrite(classify_visa_types(visitors))
    warehouse.record("predict_visa_type", **compute_visa_log_loss(table.read()))
    return table.read()


def estimate_stay_lengths(visitors: DataFrame) -> DataFrame:
    """Compute each visitor's `predicted_days` with linear regression on log stay length."""
    visitors = _train_test_split(visitors, "stay_days", STAY_FEATURES)
    profiles = (
        visitors.filter("split = 'train'")
        .groupBy(*STAY_FEATURES)
        .agg(F.avg(F.log1p("stay_days")).alias("label"), F.count("*").alias("weight"))
    )
    scored = fit_linear(profiles, STAY_FEATURES).with_scores(visitors, ["log_days"])
    days = F.greatest(F.expm1("log_days"), F.lit(0.0))
    return scored.select(
        "immigration_id", "split", "stay_days", days.alias("predicted_days")
    )


def compute_stay_mae(predictions: DataFrame) -> dict[str, float | None]:
    """Return the test mean absolute error, in log days, for the model and the training median."""
    (median,) = predictions.filter("split = 'train'").agg(F.median("stay_days")).first()
    actual = F.log1p("stay_days")
    errors = predictions.filter("split = 'test'").agg(
        F.avg(F.abs(F.log1p("predicted_days") - actual)).alias("model_log_error"),
        F.avg(F.abs(F.log1p(F.lit(median)) - actual)).alias("baseline_log_error"),
    )
    return errors.first().asDict()


def predict_stay_length(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Train a stay length model on features known at arrival and write a prediction for every id.

    Writes the test errors of the model and the baseline to the run log.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(STAY_PREDICTIONS)
    visitors = build_visitor_features(read_source(spark, sources, RAW_ARRIVALS))
    table.overwrite(estimate_stay_lengths(visitors))
    warehouse.record("predict_stay_length", **compute_stay_mae(table.read()))
    return table.read()


def _train_test_split(
    visitors: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Assign each visitor a `split` and materialize the result for training and scoring."""
    split_expr = f"""CASE WHEN {label_col} IS NULL THEN 'unlabelled'
                     WHEN immigration_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
                     ELSE 'train' END AS split"""
    return scratch.materialize(
        visitors.selectExpr("immigration_id", split_expr, label_col, *features)
    )
