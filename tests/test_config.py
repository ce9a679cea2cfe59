"""Tests for loading and validating configuration."""

from dataclasses import replace
from pathlib import Path

import pytest

from tuneloom.config import Config
from tuneloom.ml.training import plan_runs

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "configs" / "example.toml"


def test_example_config_matches_defaults():
    example = Config.from_file(EXAMPLE_CONFIG_PATH)
    default = Config("output")

    def get_non_null_params(config):
        runs = plan_runs(config.models)
        return [
            (run.name, {k: v for k, v in run.params.items() if v is not None})
            for run in runs
        ]

    assert replace(example, sources=default.sources, models=default.models) == default
    assert get_non_null_params(example) == get_non_null_params(default)


def test_section_overrides_only_specified_keys(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "config.yaml"
    path.write_text("output_dir: out\ncleaning:\n  min_class_rows: 3\nsplit:\n")
    cleaning = Config.from_file(path).cleaning
    assert (cleaning.min_class_rows, cleaning.min_duration_ms) == (3, 30_000)


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({}, "output_dir"),
        ({"output_dir": "out", "sead": 1}, "Unknown in the configuration: sead"),
        (
            {"output_dir": "out", "split": {"test": 0.2}},
            "It takes: test_share, validation_share",
        ),
        ({"output_dir": "out", "models": {"knn": {}}}, "Unknown model 'knn'"),
        ({"output_dir": "out", "models": {}}, "no model"),
    ],
)
def test_invalid_config_is_rejected_on_load(settings, message):
    with pytest.raises(ValueError, match=message):
        Config.from_dict(settings)
