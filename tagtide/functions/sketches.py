"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, when, xxhash64

# 2^14 registers: at most 8 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a sketch, hashing first since sketches skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(sketch)
