"""Column expressions for service-quality metrics.

Every rate is a ratio of sums, never a mean of rates. Weighted means divide by the total query
count, so a row with a null measure biases the mean toward zero. Division by zero or null returns
null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.settings import Settings


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def weight_by_queries(measure: str) -> Column:
    """Convert a per-query mean to a total that can be summed at any grain."""
    return F.col(measure) * F.col("query_count")


def per_query(total: str | Column) -> Column:
    """Divide a total by the query count to get a rate or mean."""
    return F.try_divide(total, "query_count")


def weighted_mean(measure: str) -> Column:
    """Return an aggregate expression for the query-weighted mean of a measure."""
    return F.try_divide(F.sum(weight_by_queries(measure)), F.sum("query_count"))


def success_rate() -> Column:
    """Return an aggregate expression for successful queries divided by total queries."""
    return F.try_divide(F.sum("num_200"), F.sum("query_count"))


def is_eligible(settings: Settings) -> Column:
    """Check whether a bucket has enough queries to be evaluated."""
    return F.col("query_count") >= settings.min_bucket_queries


def is_judged(settings: Settings) -> Column:
    """Check whether a bucket is eligible and has a non-null success count."""
    return is_eligible(settings) & F.col("num_200").isNotNull()


def is_bad(settings: Settings) -> Column:
    """Flag an eligible bucket below the minimum success rate; null if a count is missing."""
    min_successes = settings.min_success_rate * F.col("query_count")
    return is_eligible(settings) & (F.col("num_200") < min_successes)


def has_min_daily_queries(settings: Settings) -> Column:
    """Check whether an indexer has enough daily queries on a deployment for peer comparison."""
    return F.col("query_count") >= settings.credible_queries
