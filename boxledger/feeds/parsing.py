"""Audit of values that the daily job's parsing silently coerces to null or zero."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from boxledger.functions.numbers import coalesce_zero
from boxledger.functions.text import is_blank, parse_date, parse_decimal_comma
from boxledger.jobs import job
from boxledger.schema import COUNTERS, PARSED_DATES
from boxledger.sources.tables import read_snapshots, repartition_for_parsing

_STATES = ("null", "blank", "ok", "unreadable")


def audit_fields(snapshots: DataFrame) -> DataFrame:
    """Count null, blank, valid and unparseable values per provider and date or counter field.

    ``top_unreadable`` is the most frequent unparseable value, with ties going to the smallest.
    """
    fields = [*PARSED_DATES, *COUNTERS]
    unpivoted = repartition_for_parsing(snapshots).unpivot(
        "tsp", fields, "field", "text"
    )
    text = col("text")
    is_valid = when(
        col("field").isin(*PARSED_DATES), parse_date(text).isNotNull()
    ).otherwise(parse_decimal_comma(text).isNotNull())
    state = (
        when(text.isNull(), "null").when(is_valid, "ok").when(is_blank(text), "blank")
    )
    classified = unpivoted.withColumn("state", state.otherwise("unreadable"))
    invalid_text = when(col("state") == "unreadable", text).alias("text")
    counts = classified.groupBy("tsp", "field", "state", invalid_text).count()

    def count_state(name: str) -> Column:
        return coalesce_zero(F.sum(when(col("state") == name, col("count")))).alias(
            f"n_{name}"
        )

    sort_key = when(text.isNotNull(), struct(-col("count"), text))
    most_frequent = F.min(sort_key)["text"].alias("top_unreadable")
    return counts.groupBy("tsp", "field").agg(*map(count_state, _STATES), most_frequent)


@job
def field_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date and counter parse failures per provider and field."""
    return audit_fields(read_snapshots(spark, data_dir))
