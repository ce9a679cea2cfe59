"""Tests that preprocessing defaults ``hugeMethodLimit`` to the JVM's JIT limit in any session."""

from tuneloom.ml.preprocessing import NumericInput, Preprocessor

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
PREPROCESSOR = Preprocessor([NumericInput("id", 0.0, 1.0, 2.0)], [])


def test_unset_huge_method_limit_defaults_to_jit_limit(spark, setting):
    setting(HUGE_METHOD_LIMIT_KEY, "65535")
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    assert PREPROCESSOR.transform(spark.range(1)).first().features == [-0.5]
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"


def test_explicit_huge_method_limit_is_preserved(spark, setting):
    setting(HUGE_METHOD_LIMIT_KEY, "65535")
    PREPROCESSOR.transform(spark.range(1))
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "65535"
