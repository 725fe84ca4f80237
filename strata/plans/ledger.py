"""Ledger and arithmetic drills re-aimed at tables: balances, operations, top values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import python_mod
from strata.operators.aggregates import signed_total


def ledger_balance(ledger: DataFrame, account: str = "account", amount: str = "amount",
                   kind: str = "kind", credit: str = "C") -> DataFrame:
    """Credits added, every other kind subtracted, per account."""
    return signed_total(ledger, [account], amount, kind, credit)


def operation_result(op: F.Column, a: F.Column, b: F.Column) -> F.Column:
    """``+ - * /`` as named; any other operator means modulo with the divisor's sign.

    A zero divisor gives NULL for division and modulo.
    """
    return (F.when(op == "+", a + b)
             .when(op == "-", a - b)
             .when(op == "*", a * b)
             .when(op == "/", F.when(b != 0, a / b))
             .otherwise(python_mod(a, b)))


def max_of_operations(ops: DataFrame, by: str = "user_id") -> DataFrame:
    """Per group, the largest result of the operation named on each row."""
    result = operation_result(F.col("op"), F.col("a").cast("double"), F.col("b").cast("double"))
    return ops.groupBy(by).agg(F.max(result).alias("max_result"))


def top_even_total(values: DataFrame, col: str = "value", k: int = 5) -> DataFrame:
    """The ``k`` largest even values (repeats kept), descending, and their sum."""
    evens = values.where(F.col(col).isNotNull() & (F.pmod(F.col(col), F.lit(2)) == 0))
    top = evens.orderBy(F.col(col).desc()).limit(k)
    return top.agg(F.sort_array(F.collect_list(F.col(col).cast("bigint")), False).alias("top_values"),
                   F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("total"))
