"""TOML configuration for source and output locations."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from landfall.sources.layouts import ALL_SOURCES
from landfall.sources.readers import Source, get_source


@dataclass(frozen=True)
class Config:
    """Run configuration: sources by name, output directory and additional Spark settings."""

    sources: Mapping[str, Source]
    output_dir: str | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)


def load_config(path: str | Path) -> Config:
    """Read a configuration file; `landfall.example.toml` shows every setting."""
    return parse_config(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def parse_config(settings: Mapping[str, Any]) -> Config:
    """Validate settings and build a `Config`. Unknown keys raise an error to catch typos."""
    _validate_keys(
        settings, {"source_dir", "output_dir", "sources", "spark"}, "setting"
    )
    source_specs = settings.get("sources", {})
    _validate_keys(source_specs, {layout.name for layout in ALL_SOURCES}, "source")

    sources = {}
    if "source_dir" in settings:
        sources = {
            layout.name: get_source(settings["source_dir"], layout)
            for layout in ALL_SOURCES
        }
    for name, spec in source_specs.items():
        _validate_keys(
            spec,
            {source_field.name for source_field in fields(Source)},
            f"setting of {name}",
        )
        if "path" not in spec:
            raise ValueError(f"the source {name} has no path")
        sources[name] = Source(
            **{**spec, "options": _stringify_options(spec.get("options", {}))}
        )
    return Config(
        sources,
        settings.get("output_dir"),
        _stringify_options(settings.get("spark", {})),
    )


def _validate_keys(
    settings: Mapping[str, Any], allowed_keys: set[str], label: str
) -> None:
    unknown_keys = sorted(set(settings) - allowed_keys)
    if unknown_keys:
        raise ValueError(
            f"unknown {label}: {unknown_keys[0]} (known: {', '.join(sorted(allowed_keys))})"
        )


def _stringify_options(options: Mapping[str, Any]) -> dict[str, str]:
    nested_keys = [name for name, value in options.items() if isinstance(value, dict)]
    if nested_keys:
        raise ValueError(f'put a name with dots in quotes: "{nested_keys[0]}. ..."')
    return {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in options.items()
    }
