"""Configuration shared by all jobs."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from tuneloom.genres import GENRE_FAMILIES
from tuneloom.ml.training import DEFAULT_GRIDS, Grid, plan_runs
from tuneloom.operators.cleaning import CleaningRules
from tuneloom.operators.features import ModelInputs
from tuneloom.operators.metrics import MetricRules
from tuneloom.operators.reports import AcceptanceCriteria
from tuneloom.operators.splitting import DEFAULT_SEED, SplitRules
from tuneloom.schema import PRIMARY_SOURCE
from tuneloom.sources.catalogue import SourcePaths


@dataclass(frozen=True)
class Config:
    """Paths, thresholds, taxonomy, model inputs and models. Only ``output_dir`` is required."""

    output_dir: str
    sources: SourcePaths = SourcePaths()
    primary_source: str = PRIMARY_SOURCE
    taxonomy: Mapping[str, Sequence[str]] | str = field(
        default_factory=lambda: GENRE_FAMILIES
    )
    """``{family: aliases}``, or the path of a Parquet table ``(entry_no, family, alias)``."""
    cleaning: CleaningRules = CleaningRules()
    acceptance: AcceptanceCriteria = AcceptanceCriteria()
    seed: int = DEFAULT_SEED
    split: SplitRules = SplitRules()
    inputs: ModelInputs = ModelInputs()
    models: Mapping[str, Grid | None] = field(default_factory=lambda: DEFAULT_GRIDS)
    """The models to train, in order, each with its hyperparameter grid."""
    concurrent_runs: int = 3
    metrics: MetricRules = MetricRules()
    keep_versions: int | None = None
    """Number of table versions that a stream or merge retains. Defaults to all."""

    def __post_init__(self):
        if not plan_runs(self.models):
            raise ValueError("The configuration names no model to train.")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Config:
        """Build a configuration from nested dictionaries. Unknown keys raise ``ValueError``."""
        _reject_unknown_keys(settings, cls, "the configuration")
        if "output_dir" not in settings:
            raise ValueError("The configuration must name an output_dir.")
        values = dict(settings)
        for section in fields(cls):
            if is_dataclass(section.default) and section.name in values:
                overrides = values[section.name] or {}
                _reject_unknown_keys(
                    overrides, section.default, f"the section {section.name}"
                )
                values[section.name] = replace(section.default, **overrides)
        return cls(**values)

    @classmethod
    def from_file(cls, path: str | Path) -> Config:
        """Read a local TOML, JSON or (with PyYAML installed) YAML file."""
        path = Path(path)
        parsers = {
            ".toml": tomllib.loads,
            ".json": json.loads,
            ".yaml": _parse_yaml,
            ".yml": _parse_yaml,
        }
        if path.suffix not in parsers:
            raise ValueError(
                f"A configuration file must end in one of: {', '.join(parsers)}."
            )
        settings = parsers[path.suffix](path.read_text(encoding="utf-8"))
        if not isinstance(settings, dict):
            raise ValueError(f"{path} holds no settings.")
        return cls.from_dict(settings)


def _reject_unknown_keys(
    settings: Mapping[str, Any], section: Any, location: str
) -> None:
    valid_keys = [entry.name for entry in fields(section)]
    if unknown_keys := [key for key in settings if key not in valid_keys]:
        raise ValueError(
            f"Unknown in {location}: {', '.join(unknown_keys)}. It takes: {', '.join(valid_keys)}."
        )


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "Reading YAML needs PyYAML; use a TOML or JSON file instead."
        ) from error
    return yaml.safe_load(text)
