"""Job settings from a TOML file. ``settings.example.toml`` shows every section."""

import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from secondcart.features.table import FeatureSettings
from secondcart.jobs.comparison import ComparisonSettings
from secondcart.ml.preparation import Stages, Step
from secondcart.ml.presets import DEFAULT_MODELS, STAGE_CHOICES, search_space
from secondcart.ml.selection import RandomSearch

_SECTIONS = ("features", "stages", "models", "search", "comparison")


def read_settings(path: Path | None) -> ComparisonSettings:
    """Read settings from ``path``, using defaults for any that are omitted."""
    config = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    if unknown := [name for name in config if name not in _SECTIONS]:
        raise ValueError(
            f"sections must be among {', '.join(_SECTIONS)}, unlike {unknown}"
        )
    features, stages, models, search, comparison = (
        config.get(name, {}) for name in _SECTIONS
    )

    param_grids = models or dict.fromkeys(DEFAULT_MODELS, {})
    search_spaces = {
        model: search_space(model, **grid) for model, grid in param_grids.items()
    }
    return ComparisonSettings(
        search=RandomSearch(search_spaces, **search),
        stages=Stages(
            **{step: _build_stage(step, spec) for step, spec in stages.items()}
        ),
        features=FeatureSettings(**features),
        **comparison,
    )


def _build_stage(step: str, spec: Mapping[str, Any]) -> Step:
    if step not in STAGE_CHOICES:
        raise ValueError(
            f"stages must be among {', '.join(STAGE_CHOICES)}, unlike {step!r}"
        )
    choices, params = STAGE_CHOICES[step], dict(spec)
    name = params.pop("name", None)
    if name == "none":
        return None
    if name not in choices:
        raise ValueError(
            f"{step} must be named none or one of {', '.join(choices)}, not {name!r}"
        )
    return choices[name](**params)
