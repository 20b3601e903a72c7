"""Table maintenance: deduplication, retention, compaction and statistics.

The row-level rules are pure DataFrame functions; ``aerowx.sources.catalog``
applies them to catalog tables with a rewrite-and-swap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.timefmt import minus_months, ts_literal
from aerowx.functions.json_values import canonical_json

# Message types removed by the retention job: air-to-air and all-call replies.
RETENTION_TYPES = (7, 8)
RETENTION_MONTHS = 1
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++):
# 0.03 gives 2048 registers, about 2.3 % standard error, so a 10 % error bound
# is more than four standard errors away.
DISTINCT_RSD = 0.03


def document_key(data: Column) -> Column:
    """Equality key of a stored document.

    JSON texts are compared by value: key order, spacing and the way a number is
    written do not count, while 1 and "1" differ.  Text that is not JSON is
    compared as it is.
    """
    keys = F.transform(F.array(canonical_json(data)), lambda v: F.coalesce(F.concat(F.lit("j:"), v), F.concat(F.lit("t:"), data)))
    return keys[0]


def dedup_documents(docs: DataFrame) -> DataFrame:
    """One row per class of identical documents: the lowest id and its data.

    An aggregate rather than a window: the map-side partial minimum collapses
    a heavily repeated document before the shuffle.
    """
    return (
        docs.groupBy(document_key(F.col("data")).alias("_key"))
        .agg(F.min(F.struct("id", "data")).alias("_keep"))
        .select("_keep.id", "_keep.data")
    )


def distinct_documents(docs: DataFrame) -> int:
    """Number of different documents, which is what deduplication must leave."""
    return docs.select(document_key(F.col("data"))).distinct().count()


def dedup_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: pre_migrate, post_migrate, removed."""
    pre = before.agg(F.count(F.lit(1)).alias("pre_migrate"))
    post = after.agg(F.count(F.lit(1)).alias("post_migrate")).scalar()
    return pre.select("pre_migrate", post.alias("post_migrate")).select(
        "pre_migrate", "post_migrate", (F.col("pre_migrate") - F.col("post_migrate")).alias("removed")
    )


def retention_cutoff(as_of, months: int = RETENTION_MONTHS):
    return minus_months(as_of, months)


def expired(as_of, types=RETENTION_TYPES, months: int = RETENTION_MONTHS) -> Column:
    """True for messages of the given types that arrived strictly before the cutoff."""
    cutoff = ts_literal(retention_cutoff(as_of, months))
    return F.coalesce(F.col("transmission_type").isin(*types) & (F.col("parsed_time") < cutoff), F.lit(False))


def apply_retention(messages: DataFrame, as_of, types=RETENTION_TYPES, months: int = RETENTION_MONTHS) -> DataFrame:
    """The surviving messages; NULL types and NULL arrival times always survive."""
    return messages.where(~expired(as_of, types, months))


def column_stats(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: rows, NULLs (exact) and an estimate of distinct non-NULL values.

    All columns are measured in one pass: a single aggregate with three
    expressions per column, unpivoted afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        if field.dataType.typeName() in ("float", "double"):
            # Floats are counted by value: -0.0 and 0.0 are the same number.
            c = F.when(c == 0, F.lit(0).cast(field.dataType)).otherwise(c)
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"),
            F.col(f"_d{i}").cast("double").alias("distinct_values"),
        )
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.inline(rows))
