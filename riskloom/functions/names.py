"""Helpers for column names that are derived from data and may contain arbitrary characters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that ML libraries reject in feature names: braces, brackets, colon, comma and quotes.
UNSAFE_CHARACTERS = "{}[]:,\"'"

_OCCURRENCE_SUFFIX = re.compile(r"#[0-9]+\Z")


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Treat a string as a literal column name: dots and backticks have no special meaning."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def sanitize(name: str) -> str:
    return name.translate(str.maketrans("", "", UNSAFE_CHARACTERS))


def sanitize_column(name: Column | str) -> Column:
    """Apply the equivalent of `sanitize` to a column of names."""
    return F.translate(as_column(name), UNSAFE_CHARACTERS, "")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique under case-insensitive resolution, which is Spark's default.

    The second occurrence of a name, ignoring case, gets the suffix `#2`, and so on. `exact_name` reverses this.
    """
    occurrences: Counter[str] = Counter()
    unique_names = []
    for name in names:
        normalized = name.upper().casefold()
        occurrences[normalized] += 1
        needs_suffix = occurrences[normalized] > 1 or _OCCURRENCE_SUFFIX.search(name)
        unique_names.append(
            f"{name}#{occurrences[normalized]}" if needs_suffix else name
        )
    return unique_names


def get_model_feature_names(names: Iterable[str]) -> dict[str, str]:
    """Map each distinct name to a sanitized, unique model feature name, in order of first occurrence."""
    distinct_names = list(dict.fromkeys(names))
    return dict(zip(distinct_names, deduplicate_names(map(sanitize, distinct_names))))


def exact_name(stored_name: str) -> str:
    return _OCCURRENCE_SUFFIX.sub("", stored_name)
