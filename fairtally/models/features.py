"""Model features that are available at application time."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    floor,
    hour,
    lit,
    log,
    when,
)

from fairtally.operators.joins import left_join_salting_nulls
from fairtally.sources.warehouse import Warehouse

SLOTS_PER_VALUE = 64
_HOURS_PER_DAYPART = 4


def build_application_features(warehouse: Warehouse) -> DataFrame:
    """Return all tasks that have an application time, adding ``route``, ``daypart`` and ``log_amount``.

    ``log_amount`` is null unless the amount is positive and finite. Individual QR codes have too few
    applications to train on, so ``route`` uses the code's label, or "app" if there is no code.
    """
    labels = warehouse["qr_codes"].select(col("id").alias("qrcode"), "label")
    tasks = left_join_salting_nulls(
        warehouse["loan_tasks"].dropna(subset="loan_apply_time"),
        labels,
        "qrcode",
        spread="id",
    )
    amount = col("rec_amount")
    features = {
        "route": when(col("qrcode").isNull(), "app").otherwise(
            concat_ws("-", lit("code"), "label")
        ),
        "daypart": floor(hour("loan_apply_time") / _HOURS_PER_DAYPART),
        "log_amount": when((amount > 0) & (amount < float("inf")), log(amount)),
    }
    return tasks.withColumnRenamed("id", "task_id").withColumns(features)


def build_feature_hasher(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    slots_per_value: int = SLOTS_PER_VALUE,
) -> FeatureHasher:
    """Build a hasher, sized for ``df``, that adds ``features``. Hashing needs no vocabulary and ignores nulls.

    The hash space grows with the cardinality of ``categorical_cols``, so at most about one value in
    ``slots_per_value`` collides with another, regardless of the number of banks and products.
    """
    n_values = len(numeric_cols) + sum(
        df.agg(*map(approx_count_distinct, categorical_cols)).first()
    )
    return FeatureHasher(
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
        numFeatures=1 << (slots_per_value * n_values).bit_length(),
    )
