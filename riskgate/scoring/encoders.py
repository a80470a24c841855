"""Feature encoding: three numeric features pass through; three categoricals are label-encoded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.literals import folded_literal
from riskgate.functions.numbers import all_not_null, finite
from riskgate.functions.reuse import built_once
from riskgate.operators.running import rows_before, with_running_aggregates
from riskgate.operators.skew import skew_join
from riskgate.session import materialize
from riskgate.sources.tables import read_table

NUMERIC_FEATURES = ("amount", "latitude", "longitude")
CODE_COLUMNS = {
    "currency": "currency_enc",
    "transaction_type": "type_enc",
    "merchant_category": "category_enc",
}
FEATURES = (*NUMERIC_FEATURES, *CODE_COLUMNS)
ENCODED_FEATURES = (*NUMERIC_FEATURES, *CODE_COLUMNS.values())

# Up to this many classes are inlined in the query plan as map literals; larger sets use a join.
MAX_INLINE_CLASSES = 500


class Encoders:
    """Label encoders for the three categorical features, backed by an ``encoder_classes`` table."""

    def __init__(self, classes: DataFrame, max_inline: int = MAX_INLINE_CLASSES):
        self.classes = classes.select("feature", "class_value", "class_code")
        head = self.classes.take(max_inline + 1)
        self._inline = head if len(head) <= max_inline else None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Encoders":
        """Load the encoders from a model directory."""
        return cls(read_table(spark, model_dir, "encoder_classes"))

    @classmethod
    def fit(cls, transactions: DataFrame) -> "Encoders":
        """Fit encoders on the categorical values in the given transactions."""
        return cls(fit_encoder_classes(transactions))

    def with_codes(self, transactions: DataFrame) -> DataFrame:
        """Add the three encoded columns. Null or unseen values are encoded as null."""
        if self._inline is None:
            return self._with_joined_codes(transactions)

        def encode_feature(feature: str) -> Column:
            mapping = {
                value: code for name, value, code in self._inline if name == feature
            }
            return F.try_element_at(folded_literal(mapping, "map<string,int>"), feature)

        encoded_cols = {
            code_col: encode_feature(feature)
            for feature, code_col in CODE_COLUMNS.items()
        }
        return transactions.withColumns(encoded_cols)

    def with_features(self, transactions: DataFrame) -> DataFrame:
        """Add ``features``: an array of six doubles, or null if the row cannot be scored."""
        feature_array = F.array(
            *(F.col(name).cast("double") for name in ENCODED_FEATURES)
        )
        encoded_df = self.with_codes(transactions)
        return encoded_df.withColumn(
            "features", F.when(is_scorable(), feature_array)
        ).drop(*CODE_COLUMNS.values())

    def _with_joined_codes(self, transactions: DataFrame) -> DataFrame:
        encoded_df = transactions.withColumn("_row", F.xxhash64(*transactions.columns))
        for feature, code_col in CODE_COLUMNS.items():
            lookup_df = self.classes.where(F.col("feature") == feature)
            lookup_df = lookup_df.drop("feature").toDF(feature, code_col)
            encoded_df = skew_join(
                encoded_df,
                lookup_df,
                [feature],
                "_row",
                "left",
                shaped_like=transactions,
            )
        return encoded_df.drop("_row")


@built_once
def is_scorable() -> Column:
    """Check that an encoded row has finite numeric features and non-null categorical codes."""
    return all_not_null(*map(finite, NUMERIC_FEATURES), *CODE_COLUMNS.values())


def fit_encoder_classes(transactions: DataFrame) -> DataFrame:
    """Index each categorical feature's values from 0 in code point order, and count their rows."""
    categorical_cols = list(CODE_COLUMNS)
    counts_df = (
        transactions.groupBy(*categorical_cols)
        .count()
        .unpivot("count", categorical_cols, "feature", "class_value")
        .dropna(subset="class_value")
        .groupBy("feature", "class_value")
        .agg(F.sum("count").alias("transactions"))
    )
    ranked_df = with_running_aggregates(
        materialize(counts_df), ["feature"], ["class_value"], {"rank": rows_before()}
    )
    code = F.col("rank").cast("int").alias("class_code")
    return ranked_df.select("feature", "class_value", code, "transactions")
