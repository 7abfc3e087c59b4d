"""Running totals over ordered rows whose key may hold any share of a table.

Rows are dealt out by ranges of key and order, so a key with very many rows is
spread over tasks.  Each task adds up its own stretch; what a key has gathered
in earlier stretches is carried over by a table of one row for each stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import store

#: Number of the stretch of ordered rows in which a row lies.
STRETCH = "__stretch"

_TOTALS = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def stretch_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Store the rows by ranges of key and order, each with the number of its stretch."""
    dealt = rows.repartitionByRange(key, *order)
    return store(dealt.withColumn(STRETCH, F.spark_partition_id()), "stretches")


def totals_before(rows: DataFrame, key: str, order: list[str], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Append running totals over the rows of the same key that come before a row, 0 for its first.

    ``rows`` come from ``stretch_rows`` with the same key, which must not be
    null.  ``totals`` names for each new column how to gather (``sum`` or
    ``xor``) and which column of whole numbers.
    """
    def gather(over: Window, source: dict[str, str]):
        return {name: F.coalesce(_TOTALS[how][0](source[name]).over(over), F.lit(0)) for name, (how, _) in totals.items()}

    stretches = rows.groupBy(key, STRETCH).agg(*(_TOTALS[how][0](column).alias(f"__{name}")
                                                 for name, (how, column) in totals.items()))
    earlier = Window.partitionBy(key).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    carried = (stretches.withColumns({f"__{name}": value for name, value in
                                      gather(earlier, {name: f"__{name}" for name in totals}).items()}
                                     | {"__goes_on": F.lag(STRETCH).over(Window.partitionBy(key).orderBy(STRETCH))})
               .where(F.col("__goes_on").isNotNull()).drop("__goes_on"))
    within = Window.partitionBy(STRETCH, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = rows.withColumns(gather(within, {name: column for name, (_, column) in totals.items()}))
    # only the key at the start of a stretch can go on from the one before, so there are fewer rows than stretches
    joined = known.join(F.broadcast(carried), [key, STRETCH], "left")
    added = {name: _TOTALS[how][1](F.col(name), F.coalesce(f"__{name}", F.lit(0))) for name, (how, _) in totals.items()}
    return joined.select(*rows.columns, *(value.alias(name) for name, value in added.items()))
