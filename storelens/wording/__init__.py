"""Localized message templates for all human-readable report text.

Each language has one TOML file next to this module. Its `{name}` placeholders are filled from columns. Field
names and statuses are always in English, so reports stay machine-readable in every language.
"""

import tomllib
from collections.abc import Mapping
from functools import cache
from importlib import resources
from typing import Literal, get_args

Language = Literal["en", "zh"]

LANGUAGES = get_args(Language)
ENGLISH: Language = "en"


@cache
def phrases(language: Language) -> Mapping[str, Mapping[str, str]]:
    """Load the message templates for a language, keyed by section and name."""
    if language not in LANGUAGES:
        raise ValueError(f"Unknown language {language!r}; expected one of {LANGUAGES}.")
    return tomllib.loads(
        resources.files(__name__)
        .joinpath(f"{language}.toml")
        .read_text(encoding="utf-8")
    )
