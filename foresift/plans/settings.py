"""Format and parse job settings as strings. Dotted names address nested model settings, e.g. ``forest.depth=12``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import MISSING, fields, is_dataclass, replace
from fractions import Fraction

from foresift.plans.job import Job


def _get_defaults(job_cls: type[Job]) -> dict[str, object]:
    defaults = {
        field.name: field.default
        for field in fields(job_cls)
        if field.default is not MISSING
    }
    factory_fields = (
        field for field in fields(job_cls) if field.default_factory is not MISSING
    )
    return defaults | {field.name: field.default_factory() for field in factory_fields}


def _flatten_setting(
    value: object, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the dotted name and string form of each leaf in ``value``, skipping unsupported types."""
    if isinstance(value, int | float | str | Fraction):
        yield ".".join(path), str(value)
    elif isinstance(value, Sequence) and all(isinstance(item, int) for item in value):
        yield ".".join(path), ",".join(map(str, value))
    elif isinstance(value, Mapping) or is_dataclass(value):
        for name, child in (
            value if isinstance(value, Mapping) else vars(value)
        ).items():
            if name.isidentifier():
                yield from _flatten_setting(child, (*path, name))


def _parse_value(text: str, like: object) -> object:
    if isinstance(like, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"Expected true or false, not {text!r}")
        return text.lower() == "true"
    if isinstance(like, int | float | str | Fraction):
        return type(like)(text)
    return tuple(int(item) for item in text.split(","))


def _replace_at_path(value: object, path: Sequence[str], text: str) -> object:
    """Return a copy of ``value`` with the setting at ``path`` parsed from ``text``."""
    if not path:
        return _parse_value(text, like=value)
    name, *rest = path
    if isinstance(value, Mapping):
        return {**value, name: _replace_at_path(value[name], rest, text)}
    return replace(value, **{name: _replace_at_path(getattr(value, name), rest, text)})


def describe_settings(job_cls: type[Job]) -> dict[str, str]:
    """Return the setting names that :func:`parse_settings` accepts for a job, with their defaults."""
    return dict(_flatten_setting(_get_defaults(job_cls)))


def parse_settings(job_cls: type[Job], assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for ``job_cls``, casting each to its default's type."""
    known_settings, settings, overridden_fields = (
        describe_settings(job_cls),
        _get_defaults(job_cls),
        [],
    )
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in known_settings:
            raise ValueError(
                f"Unknown settings in {assignment!r}; write name=value with one of {list(known_settings)}"
            )
        path = name.split(".")
        settings = _replace_at_path(settings, path, text)
        overridden_fields.append(path[0])
    return {name: settings[name] for name in overridden_fields}
