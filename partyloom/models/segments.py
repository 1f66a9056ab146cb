"""Market segment prediction for groups with a missing segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, lit, log2, struct, when

from partyloom.functions.text import parse_head_count
from partyloom.models.classifier import predict_labels
from partyloom.operators.grouping import aggregate_by
from partyloom.plans.lookup import with_trimmed_keys
from partyloom.sources.tables import read_stored_export

# Segments depend mostly on group size, so sizes are binned on a log scale with three bands per doubling.
_BANDS_PER_DOUBLING = 3


def predict_segments(lookup: DataFrame) -> DataFrame:
    """Return each group's most frequent ``known_segment`` and the segment predicted from its size and industry."""
    rows = with_trimmed_keys(lookup).filter(col("group_no").isNotNull())
    sort_key = when(
        col("market_segment").isNotNull(), struct(-col("count"), "market_segment")
    )
    segment_counts = rows.groupBy("group_no", "market_segment").count()
    groups = aggregate_by(
        segment_counts, ["group_no"], F.min(sort_key)["market_segment"].alias("known")
    )

    band = F.round(
        log2(avg(parse_head_count(col("covered_lives"))) + 1) * _BANDS_PER_DOUBLING
    ).cast("int")
    sizes = rows.groupBy("group_no").agg(
        concat(lit("size:"), band.cast("string")).alias("token")
    )
    industries = rows.select(
        "group_no", concat(lit("industry:"), coalesce("industry_name", "industry_code"))
    )
    predictions = predict_labels(groups, sizes.union(industries), ["group_no"])
    return predictions.withColumnsRenamed(
        {"known": "known_segment", "predicted": "predicted_segment"}
    )


def market_segment_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the known and predicted market segment of every group in the stored lookup table."""
    return predict_segments(read_stored_export(spark, table_dir).lookup)
