"""Declarative not-null and uniqueness tests, evaluated in one pass over each table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.operators.rows import create_literal_df

NOT_NULL = "not_null"
UNIQUE = "unique"

# Table name -> column name -> the tests on that column.
DeclaredTests = Mapping[str, Mapping[str, Sequence[str]]]

_TEST_COLUMNS = {
    "test_no": "int",
    "table_name": "string",
    "column_name": "string",
    "test": "string",
}


class DataQualityError(Exception):
    """Raised when a data quality check fails in strict mode."""


def run_tests(tables: Mapping[str, DataFrame], suite: DeclaredTests) -> DataFrame:
    """Run the declared tests and return one row per test, with its `failures` count and `passed` flag.

    A not-null test counts the rows with a null value. A uniqueness test counts the distinct non-null values
    that occur more than once.
    """
    tests = [
        (table, column, test)
        for table in suite
        for column, test_types in suite[table].items()
        for test in test_types
    ]
    unknown_tests = {test for _, _, test in tests} - {NOT_NULL, UNIQUE}
    if unknown_tests:
        raise ValueError(f"Unknown tests: {sorted(unknown_tests)}")
    spark = next(iter(tables.values())).sparkSession

    test_inputs = create_literal_df(spark, {"test_no": "int", "value": "string"})
    for table in suite:
        input_exprs = [
            _build_test_input(test_no, column, test)
            for test_no, (test_table, column, test) in enumerate(tests)
            if test_table == table
        ]
        table_inputs = (
            tables[table]
            .select(F.inline(F.array(*input_exprs)))
            .filter("test_no IS NOT NULL")
        )
        test_inputs = test_inputs.unionByName(table_inputs)
    failures = (
        test_inputs.groupBy("test_no", "value")
        .agg(F.count("*").alias("holders"))
        .groupBy("test_no")
        .agg(
            F.expr(
                "sum(CASE WHEN value IS NULL THEN holders WHEN holders > 1 THEN 1 END) AS failures"
            )
        )
    )
    test_metadata = create_literal_df(
        spark, _TEST_COLUMNS, [(test_no, *test) for test_no, test in enumerate(tests)]
    )
    results = (
        test_metadata.join(failures, "test_no", "left")
        .drop("test_no")
        .fillna({"failures": 0})
    )
    return results.withColumn("passed", F.col("failures") == 0)


def all_passed(results: DataFrame) -> bool:
    """Return whether every test in the output of `run_tests` passed."""
    return results.filter("NOT passed").isEmpty()


def _build_test_input(test_no: int, column: str, test: str) -> Column:
    """Build a test's per-row input: null values for a not-null test, non-null values for a uniqueness test."""
    is_relevant = F.isnull(column) if test == NOT_NULL else F.isnotnull(column)
    return F.when(
        is_relevant,
        F.expr(f"struct({test_no} AS test_no, string(`{column}`) AS value)"),
    )
