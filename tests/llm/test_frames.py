"""Tests for the DataFrame helpers shared by the text operators."""

from pyspark.sql.functions import xxhash64

from tests.llm.corpora import assert_rows_equal
from tuneloom.llm.frames import add_row_number_by_key, with_row_ids


def test_row_numbers_are_independent_of_input_order(spark):
    df = spark.range(0, 90, numPartitions=4).selectExpr(
        "id", "nullif(id % 3, 0) AS key"
    )
    indexed_df = with_row_ids(df, "serial")
    expected = [(n, n // 3) for n in range(90)]
    for input_df in (indexed_df, indexed_df.repartition(7, xxhash64("id"))):
        assert_rows_equal(
            add_row_number_by_key(input_df, "key", "serial", "n").select("id", "n"),
            expected,
        )
