"""HyperLogLog estimates of distinct clients for any period, since exact counts are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
    year,
)

from finmart.functions.dates import month_of
from finmart.operators.frames import aggregate_with_subtotals

# 2^14 HyperLogLog buckets: at most about 8 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
SKETCH_TABLE = "billed_client_sketches"


def build_client_sketches(revenue_df: DataFrame) -> DataFrame:
    """Build a sketch of billed clients per business unit and month. Duplicates have no effect."""
    # Hash the client first: sketches ignore the empty string, which is a valid client.
    sketch = hll_sketch_agg(xxhash64("client"), SKETCH_BITS)
    month = month_of("accrual_date").alias("month")
    return revenue_df.groupBy("business_unit", month).agg(sketch.alias("clients"))


def estimate_billed_clients(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct billed clients by merging the output of :func:`build_client_sketches`.

    Returns estimates per business unit and year, per business unit, per year and overall.
    """
    estimate = hll_sketch_estimate(hll_union_agg("clients"))
    return aggregate_with_subtotals(
        sketches_df.withColumn("year_no", year("month")),
        ["business_unit", "year_no"],
        [coalesce(estimate, lit(0)).alias("billed_clients")],
        cube=True,
    ).drop("detail_level")
