"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator and null placeholder for hashed keys. Do not change these values: keys already
# stored in existing warehouses were generated with them.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and concatenated.

    Unlike a sequence, a hash key needs no coordination between tasks.
    """
    key_parts = [
        F.coalesce(column.cast("string"), F.lit(NULL_KEY_PART)) for column in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *key_parts))
