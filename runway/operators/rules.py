"""Rule checks that split rows into accepted and rejected, listing every failed rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split_by_reasons(df: DataFrame, reasons_col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows) by whether the reasons array is empty."""
    ok = F.size(F.col(reasons_col)) == 0
    return df.where(ok), df.where(~ok)


def code_lookup(df: DataFrame, code_col: str, alias: str) -> DataFrame:
    """Distinct non-NULL codes of a dimension, for membership joins."""
    return (df.select(F.col(code_col).alias(alias))
            .where(F.col(alias).isNotNull()).distinct()
            .withColumn(f"{alias}_known", F.lit(True)))
