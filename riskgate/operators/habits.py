"""Read behaviour profiles and compare transactions against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.functions.json_fields import cast_variant_strict, with_parsed_json
from riskgate.functions.numbers import finite, null_to_false, nan_to_null
from riskgate.schemas import PROFILE_VALUES

UNUSUAL_AMOUNT_STDDEVS = 3


def profile_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored profiles with updates, dropping rows with a null ``user_id``.

    Stored profiles have a null ``update_seq``.
    """
    versions = stored.unionByName(updates, allowMissingColumns=True).dropna(
        subset="user_id"
    )
    return versions.select("user_id", "update_seq", *PROFILE_VALUES, "created_at")


def with_category_list(profiles: DataFrame) -> DataFrame:
    """Parse ``usual_categories`` into ``category_list``.

    The result is null unless the value is a non-empty JSON array of strings.
    """
    parsed = with_parsed_json(
        profiles, "category_list", F.col("usual_categories"), "array<variant>"
    )
    categories = F.transform(
        "category_list", lambda x: cast_variant_strict(x, "string")
    )
    is_valid = (F.size(categories) > 0) & F.forall(categories, lambda x: x.isNotNull())
    return parsed.withColumn("category_list", F.when(is_valid, categories))


def amount_z() -> Column:
    """Return the amount's z-score against the profile, or null if it is undefined."""
    stddev = finite("std_amount")
    return F.when(stddev > 0, (finite("amount") - finite("avg_amount")) / stddev)


def profile_deviation_flags() -> dict[str, Column]:
    """Build anomaly flags for transactions joined to profiles; missing values yield false."""
    deviation = nan_to_null(F.col("amount") - F.col("avg_amount"))
    stddev = F.col("std_amount")
    return {
        "odd_amount": null_to_false(
            (stddev > 0) & (deviation > UNUSUAL_AMOUNT_STDDEVS * stddev)
        ),
        "odd_country": null_to_false(F.col("country") != F.col("usual_country")),
        "odd_device": null_to_false(
            F.col("device_fingerprint") != F.col("usual_device")
        ),
        "odd_category": null_to_false(
            ~F.array_contains("category_list", F.col("merchant_category"))
        ),
    }
