"""Load settings from JSON files and validate them fully before any job starts.

Each section's schema comes from the dataclass or function it configures: parameter names define the allowed keys,
and type annotations define the expected value types.
"""

import dataclasses
import inspect
import json
import re
import types
import typing
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path
from typing import Any, Literal, TypeVar

Section = TypeVar("Section")

_DURATION_PATTERN = re.compile(
    r"(?P<count>\d+) (?P<unit>millisecond|second|minute|hour|day)s?"
)


class SettingsError(ValueError):
    """Raised when the settings are unreadable, incomplete or inconsistent."""


def load(paths: Iterable[str]) -> dict[str, Any]:
    """Load and deep-merge the JSON objects at ``paths``; later files override earlier ones."""
    settings: dict[str, Any] = {}
    for path in paths:
        try:
            contents = json.loads(Path(path).read_text("utf-8"))
        except (OSError, ValueError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        settings = _merged(settings, expect_object(contents, str(path)))
    return settings


def build_section(section_cls: type[Section], config: Any, where: str) -> Section:
    """Instantiate the dataclass ``section_cls`` from a JSON object; ``where`` is its key path in error messages."""
    kwargs = parse_kwargs(section_cls, config, where)
    try:
        return section_cls(**kwargs)
    except ValueError as error:
        raise SettingsError(f"{where}: {error}") from error


def parse_kwargs(
    target: Callable, config: Any, where: str, supplied: Iterable[str] = ()
) -> dict[str, Any]:
    """Parse a JSON object into validated keyword arguments for ``target``, excluding those ``supplied`` elsewhere."""
    parameters = {
        name: param
        for name, param in inspect.signature(target).parameters.items()
        if name not in supplied
    }
    required = [
        name for name, param in parameters.items() if param.default is param.empty
    ]
    check_keys(config, where, allowed=parameters, required=required)
    return {
        name: convert_value(value, parameters[name].annotation, f"{where}.{name}")
        for name, value in config.items()
    }


def check_keys(
    config: Any, where: str, allowed: Iterable[str], required: Iterable[str] = ()
) -> None:
    unknown = sorted(set(expect_object(config, where)) - set(allowed))
    if unknown:
        raise SettingsError(
            f"{where}: unknown {', '.join(unknown)}; known are {', '.join(allowed) or 'none'}"
        )
    missing = [name for name in required if name not in config]
    if missing:
        raise SettingsError(f"{where}: missing {', '.join(missing)}")


def expect_object(value: Any, where: str) -> Mapping[str, Any]:
    _require(isinstance(value, Mapping), where, "a JSON object")
    return value


def convert_value(value: Any, expected_type: Any, where: str) -> Any:
    """Validate a JSON value and convert it to ``expected_type``."""
    origin = typing.get_origin(expected_type) or expected_type
    type_args = typing.get_args(expected_type)
    if origin is types.UnionType:
        return None if value is None else convert_value(value, type_args[0], where)
    if dataclasses.is_dataclass(origin):
        return build_section(origin, value, where)
    if origin is Mapping:
        return dict(expect_object(value, where))
    if origin is tuple:
        _require(isinstance(value, list), where, "a list")
        return tuple(convert_value(element, type_args[0], where) for element in value)
    if origin is Literal:
        _require(value in type_args, where, f"one of {', '.join(type_args)}")
        return value
    return _SCALAR_PARSERS[origin](value, where)


def _parse_string(value: Any, where: str) -> str:
    _require(isinstance(value, str) and value != "", where, "text and not empty")
    return value


def _parse_count(value: Any, where: str) -> int:
    _require(type(value) is int and value >= 0, where, "a whole number, 0 or more")
    return value


def _parse_float(value: Any, where: str) -> float:
    _require(type(value) in (int, float), where, "a number")
    return float(value)


def _parse_duration(value: Any, where: str) -> timedelta:
    duration = _DURATION_PATTERN.fullmatch(str(value))
    _require(
        bool(duration and int(duration["count"])),
        where,
        'a length of time such as "10 seconds"',
    )
    return timedelta(**{f"{duration['unit']}s": int(duration["count"])})


def _parse_date(value: Any, where: str) -> date:
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise SettingsError(f'{where} must be a date such as "2024-12-01"') from None


_SCALAR_PARSERS = {
    str: _parse_string,
    int: _parse_count,
    float: _parse_float,
    timedelta: _parse_duration,
    date: _parse_date,
}


def _require(condition: bool, where: str, expected: str) -> None:
    if not condition:
        raise SettingsError(f"{where} must be {expected}")


def _merged(base: Mapping[str, Any], overrides: Mapping[str, Any]) -> dict[str, Any]:
    merged = dict(base)
    for key, value in overrides.items():
        both_mappings = isinstance(value, Mapping) and isinstance(
            merged.get(key), Mapping
        )
        merged[key] = _merged(merged[key], value) if both_mappings else value
    return merged
