"""Helpers that control where expensive expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct, when


def with_columns_no_pushdown(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so that they are evaluated once per row.

    Spark pushes a filter below a plain projection by inlining the projected expressions, which would
    re-parse a message for every predicate on it. Filters on a generator's output are not pushed down.
    """
    return rows.select("*", inline(array(struct(*columns.values()))).alias(*columns))


def with_columns_no_codegen(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``with_columns_no_pushdown``, but without whole-stage codegen, for very large expressions.

    An always-true higher-order function call excludes the projection from whole-stage codegen,
    which would generate a single method too large for the JVM to JIT-compile and run several times
    slower. Outside whole-stage codegen, Spark splits the generated code into small methods.
    """
    always_true = expr("forall(array(), item -> false)")
    temp_columns = {
        f"_apart_{name}": when(always_true, column) for name, column in columns.items()
    }
    return with_columns_no_pushdown(
        rows.withColumns(temp_columns), **dict(zip(columns, temp_columns))
    ).drop(*temp_columns)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions, such as a three-partition topic, to use all cores.

    Parsing and tagging cost far more than the shuffle. An input with enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
