"""Column expressions for percentages, conditional sums, quantiles and row indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each estimate is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def percent(part: Column, total: Column, scale: int = 0) -> Column:
    """Return ``part`` as a percentage of ``total`` to ``scale`` decimals, or 0 if the total is 0.

    Uses half-even (banker's) rounding, so 1 of 8 gives 12 and 3 of 8 gives 38.
    """
    return F.when(total > 0, F.bround(part * 100.0 / total, scale)).otherwise(0.0)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows in a group that match ``condition``; 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def quantiles(column: str) -> list[Column]:
    """Estimate ``p50``, ``p90`` and ``p99`` from one mergeable sketch, without interpolation."""
    estimates = F.percentile_approx(
        column, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    # The id stores the partition id in its upper bits and the row index in the lower 33.
    return F.monotonically_increasing_id() % 2**33
