"""Settings from a TOML file. Every setting is optional; `config/example.toml` shows them all."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import MISSING, dataclass, field, fields
from typing import Any

from candlewick.models.specs import ENSEMBLE, ModelSpec
from candlewick.operators.samples import WalkForward
from candlewick.plans.experiment import DEFAULT_SETTINGS, TrainingSettings
from candlewick.sources.exchange import Exchange

Section = Mapping[str, Any]


@dataclass(frozen=True)
class Config:
    """Settings for training, `Exchange` (`pacing`), ccxt (`client`) and the session (`spark`)."""

    training: TrainingSettings = DEFAULT_SETTINGS
    pacing: Section = field(default_factory=dict)
    client: Section = field(default_factory=dict)
    spark: Section = field(default_factory=dict)


def load_config(path: str) -> Config:
    """Load a config file. Raises ValueError for an unknown key, wrong type or invalid value."""
    with open(path, "rb") as file:
        raw_config = tomllib.load(file)
    _reject_unknown_keys(
        raw_config, ("training", "models", "exchange", "spark"), "the settings file"
    )
    training = dict(raw_config.get("training", {}))
    pacing = dict(raw_config.get("exchange", {}))
    fold_options = {"n_folds": training.pop("n_folds")} if "n_folds" in training else {}
    client = pacing.pop("client", {})
    settings = TrainingSettings(
        walk=WalkForward(**_validate_section(fold_options, WalkForward, "[training]")),
        models=_parse_model_specs(raw_config.get("models", {})),
        **_validate_section(training, TrainingSettings, "[training]"),
    )
    pacing = _validate_section(pacing, Exchange, "[exchange]")
    return Config(settings, pacing, client, raw_config.get("spark", {}))


def _parse_model_specs(sections: Mapping[str, Section]) -> tuple[ModelSpec, ...]:
    spec_classes = {spec.name: type(spec) for spec in ENSEMBLE}
    _reject_unknown_keys(sections, spec_classes, "[models]")
    return tuple(
        spec_class(
            **_validate_section(sections.get(name, {}), spec_class, f"[models.{name}]")
        )
        for name, spec_class in spec_classes.items()
    )


def _validate_section(section: Section, target_class: type, location: str) -> Section:
    """Validate `section` against a dataclass's numeric and boolean fields, and return it."""
    defaults = {
        f.name: f.default for f in fields(target_class) if f.default is not MISSING
    }
    field_types = {
        name: type(v) for name, v in defaults.items() if isinstance(v, int | float)
    }
    _reject_unknown_keys(section, field_types, location)
    for name, value in section.items():
        if type(value) is not field_types[name] and (
            type(value),
            field_types[name],
        ) != (int, float):
            raise ValueError(
                f"{name} in {location} must be of type {field_types[name].__name__}"
            )
    return section


def _reject_unknown_keys(
    section: Section, allowed_keys: Iterable[str], location: str
) -> None:
    if unknown_keys := sorted(section.keys() - set(allowed_keys)):
        raise ValueError(f"Unknown in {location}: {', '.join(unknown_keys)}")
