"""The model-ready job keeps generated code JIT-compilable, even in an externally created session."""

from tuneloom.config import Config
from tuneloom.jobs.model_ready import derive_features_and_split
from tuneloom.schema import FAMILY, ROW_NO, SOURCE

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_deriving_features_sets_huge_method_limit(spark, table, setting, tmp_path):
    setting(HUGE_METHOD_LIMIT_KEY, "65535")
    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
    config = Config(output_dir=str(tmp_path))
    rows = [(config.primary_source, row_no, "pop") for row_no in range(4)]
    derive_features_and_split(
        table(f"{SOURCE} string, {ROW_NO} long, {FAMILY} string", *rows), config
    )
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
