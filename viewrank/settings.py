"""Streaming job settings, loaded per environment from a TOML file and validated at startup."""

import os
import tomllib
from dataclasses import dataclass, field, fields
from datetime import timedelta
from typing import Any

from viewrank.functions.windows import Hopping
from viewrank.schemas import TOPIC_SCHEMAS

SECURITY_PROTOCOLS = ("PLAINTEXT", "SSL", "SASL_PLAINTEXT", "SASL_SSL")


class SettingsError(ValueError):
    """Raised before a job starts if its settings are missing, invalid or inconsistent."""


@dataclass(frozen=True)
class KafkaSettings:
    """Kafka connection settings. SASL credentials come from an environment variable, not the config file."""

    bootstrap_servers: str
    pageviews_topic: str = "pageviews"
    users_topic: str = "users"
    top_pages_topic: str = "toppages"
    client_id: str = "viewrank"
    acks: str = "all"
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    jaas_config_variable: str = ""
    batch_offsets: int | None = None
    min_partitions: int | None = None
    client_properties: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        _require_types(self)
        _require_positive(self, "batch_offsets", "min_partitions")
        _require(self.bootstrap_servers.strip(), "bootstrap_servers is empty")
        _require(
            self.acks in ("0", "1", "all"), f"acks must be 0, 1 or all, not {self.acks}"
        )
        _require(
            self.security_protocol in SECURITY_PROTOCOLS,
            f"security_protocol must be one of {', '.join(SECURITY_PROTOCOLS)}",
        )
        _require(
            not self.uses_sasl or self.jaas_config_variable in os.environ,
            "jaas_config_variable must name an environment variable that holds the SASL login",
        )

    @property
    def uses_sasl(self) -> bool:
        return self.security_protocol.startswith("SASL")


@dataclass(frozen=True)
class Settings:
    """Where a job reads and writes, and how it ranks. ``conf/example.toml`` explains each value."""

    output: str
    state: str
    pageviews: str | None = None
    user_changes: str | None = None
    pageview_frames: str | None = None
    user_frames: str | None = None
    registry_schemas: str | None = None
    window_seconds: int = 60
    advance_seconds: int = 10
    grace_seconds: int = 60
    peak_retention_seconds: int = 86_400
    half_life_seconds: int = 21_600
    hold_views: bool = False
    list_length: int = 10
    trigger_seconds: int = 60
    stop_seconds: int = 10
    batch_files: int | None = None
    backlog_days: int = 7
    compact_every: int = 100
    kafka: KafkaSettings | None = None

    def __post_init__(self) -> None:
        _require_types(self)
        _require_positive(
            self,
            "advance_seconds",
            "half_life_seconds",
            "list_length",
            "trigger_seconds",
        )
        _require_positive(self, "batch_files", "backlog_days", "compact_every")
        for name in ("grace_seconds", "stop_seconds"):
            _require(getattr(self, name) >= 0, f"{name} must not be negative")
        _require(
            self.advance_seconds <= self.window_seconds,
            "advance_seconds exceeds window_seconds",
        )
        _require(
            self.window_seconds <= self.peak_retention_seconds,
            "window_seconds exceeds peak_retention_seconds",
        )
        for name in ("output", "state"):
            path = getattr(self, name)
            _require(path.strip(), f"{name} is empty")
            for other in (*TOPIC_SCHEMAS, "output", "state"):
                _require(
                    other == name or not _is_subpath(path, getattr(self, other)),
                    f"{name} lies inside {other}",
                )

    @property
    def windows(self) -> Hopping:
        return Hopping(
            timedelta(seconds=self.window_seconds),
            timedelta(seconds=self.advance_seconds),
        )

    @property
    def grace(self) -> timedelta:
        return timedelta(seconds=self.grace_seconds)

    @property
    def half_life(self) -> timedelta:
        return timedelta(seconds=self.half_life_seconds)

    @classmethod
    def load(cls, path: str, environment: str) -> "Settings":
        """Load ``[defaults]`` from a TOML file and apply the ``[environments.<environment>]`` overrides."""
        try:
            with open(path, "rb") as file:
                config = tomllib.load(file)
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        unknown_sections = sorted(config.keys() - {"defaults", "environments"})
        _require(
            not unknown_sections, f"unknown sections: {', '.join(unknown_sections)}"
        )
        environments = config.get("environments", {})
        _require(
            environment in environments,
            f"{path} has no environment named {environment}",
        )

        values = _merge_overrides(config.get("defaults", {}), environments[environment])
        if isinstance(values.get("kafka"), dict):
            values["kafka"] = _build_settings(KafkaSettings, values["kafka"])
        return _build_settings(cls, values)


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_positive(settings: Any, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        _require(value is None or value > 0, f"{name} must be positive")


def _require_types(settings: Any) -> None:
    for field_def in fields(settings):
        value = getattr(settings, field_def.name)
        type_matches = isinstance(value, field_def.type) and isinstance(
            value, bool
        ) == (field_def.type is bool)
        _require(
            type_matches, f"{field_def.name} cannot be of type {type(value).__name__}"
        )


def _is_subpath(path: str, parent: str | None) -> bool:
    return bool(parent) and f"{path.rstrip('/')}/".startswith(f"{parent.rstrip('/')}/")


def _merge_overrides(base: dict, overrides: dict) -> dict:
    merged = dict(base)
    for name, value in overrides.items():
        is_nested = isinstance(value, dict) and isinstance(base.get(name), dict)
        merged[name] = _merge_overrides(base[name], value) if is_nested else value
    return merged


def _build_settings(settings_cls: type, values: dict) -> Any:
    unknown_keys = sorted(
        values.keys() - {field_def.name for field_def in fields(settings_cls)}
    )
    _require(not unknown_keys, f"unknown settings: {', '.join(unknown_keys)}")
    try:
        return settings_cls(**values)
    except TypeError as error:
        raise SettingsError(f"incomplete settings: {error}") from error
