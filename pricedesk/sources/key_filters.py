"""Parquet write options and filters for looking up scattered keys without a full scan.

Files are split into small row groups, each with a Bloom filter on the key hash. A lookup pushes the
batch's hashes down to the scan, which then reads one row group per key regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

KEY_HASH_COLUMN = "_key_hash"

NUM_BUCKETS = 16
ROW_GROUP_ROWS = 8192

# Maximum number of hashes collected to the driver. The row groups for this many keys hold a billion
# rows, so a larger batch would prune almost nothing in any smaller table.
MAX_IN_FILTER_KEYS = 1 << 17

# Every key in a batch is tested against each row group, so the false positive rate must be tiny.
_BLOOM_FILTER_FPP = 1e-7


def key_hash(key: str) -> Column:
    """Hash column ``key`` as a string, so that the result does not depend on integer width."""
    return xxhash64(col(key).cast("string"))


def hash_bucket(key: str, buckets: int = NUM_BUCKETS) -> Column:
    """Return a hash bucket to partition undated tables by, so a batch reads only its buckets."""
    return pmod(key_hash(key), lit(buckets))


def key_pushdown_filter(batch: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that keeps all stored rows whose key is in ``batch``."""
    hashes_df = batch.select(key_hash(key)).distinct()
    hashes = hashes_df.limit(MAX_IN_FILTER_KEYS + 1).toArrow().column(0).to_pylist()
    if not hashes or len(hashes) > MAX_IN_FILTER_KEYS:
        return lit(bool(hashes))
    return expr(f"{KEY_HASH_COLUMN} IN ({','.join(f'{value}L' for value in hashes)})")


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return Parquet write options for small row groups with Bloom filters on ``columns``."""
    options = {"parquet.block.row.count.limit": str(ROW_GROUP_ROWS)}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = str(ROW_GROUP_ROWS)
        options[f"parquet.bloom.filter.fpp#{column}"] = str(_BLOOM_FILTER_FPP)
    return options
