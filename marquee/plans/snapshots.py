"""A stored table brought up to date with a newer dump, snapshot by snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import write_keyed


def differences(stored: DataFrame, dump: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two tables with the same columns and a unique key.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` lists what
    differs in a changed row, in the table's order.  Null equals null only.
    """
    values = [name for name in dump.columns if name != key]
    old = stored.select(key, F.struct(F.lit(True).alias("here"), *values).alias("old"))
    new = dump.select(key, F.struct(F.lit(True).alias("here"), *values).alias("new"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name) for name in values])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    rows = old.join(new, key, "full").select(key, change.alias("change"), differing.alias("changed_columns"))
    rows = rows.where("change is not null")
    return rows.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def sync_table(stored: DataFrame, dump: DataFrame, key: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the dump as the table's next snapshot at ``path``; return it and what differs from the stored one.

    The stored snapshot stays as it is, so its readers aren't disturbed.
    """
    snapshot = write_keyed(dump, path, key)
    return snapshot, differences(stored, snapshot, key)
