"""Job settings, read from a TOML file and the environment.

``WEIRHOUSE_<SECTION>_<NAME>`` overrides ``name`` in ``[section]``, so secrets such as
``WEIRHOUSE_TOPIC_PASSWORD`` never have to be written to a file.
"""

import dataclasses
import os
import tomllib
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

ENVIRONMENT_PREFIX = "WEIRHOUSE_"


class SettingsError(ValueError):
    """A setting is missing, unknown or invalid. The message never contains secrets."""


def load_settings(
    path: str | None = None, environment: Mapping[str, str] = os.environ
) -> dict[str, dict[str, Any]]:
    """Load all settings sections. Missing sections default to empty."""
    sections: dict[str, dict[str, Any]] = defaultdict(dict)
    if path:
        with open(path, "rb") as file:
            sections.update(tomllib.load(file))
    for variable, value in environment.items():
        if variable.startswith(ENVIRONMENT_PREFIX):
            section, _, name = (
                variable.removeprefix(ENVIRONMENT_PREFIX).lower().partition("_")
            )
            sections[section][name] = value
    return sections


def parse_section[T](settings_cls: type[T], section: Mapping[str, Any]) -> T:
    """Build a settings dataclass, reporting all missing or unknown settings in one error."""
    fields = dataclasses.fields(settings_cls)
    required = [field.name for field in fields if field.default is dataclasses.MISSING]
    known = {field.name for field in fields}
    errors = [
        f"{name} is missing" for name in required if section.get(name) in (None, "")
    ]
    errors += [f"{name} is unknown" for name in section if name not in known]
    if errors:
        raise SettingsError(f"{settings_cls.__name__}: {', '.join(errors)}")
    return settings_cls(**section)
