"""What the columns of a table hold, before there are rules for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.text import MISSING_TOKENS, strip

#: Sketches have two to this power counters of a byte; their standard error is then 0.6 %.
PRECISION = 15


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``df``, from one pass over it.

    ``placeholder_rows`` counts texts that stand for a missing value. ``distinct_values``
    is estimated from a sketch of fixed size, so no values are gathered or shuffled.
    """
    def counts(f: T.StructField):
        c = F.col(f"`{f.name}`")
        # The sketch leaves out empty texts, so no text may be empty.
        marked = F.concat(F.lit("="), c.cast("string"))
        missing = F.count_if(strip(c).isin(*MISSING_TOKENS)) if isinstance(f.dataType, T.StringType) else F.lit(0)
        return F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("input_rows"),
            F.count(c).alias("non_null_rows"), missing.cast("long").alias("placeholder_rows"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, F.lit(PRECISION))), F.lit(0)).cast("double").alias("distinct_values"),
        )

    return df.agg(F.array(*[counts(f) for f in df.schema]).alias("columns")).select(F.inline("columns"))
