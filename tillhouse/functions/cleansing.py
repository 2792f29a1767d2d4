"""Column expressions for text cleansing, code normalization, range validation and binning."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, lower, nullif, trim, when

from tillhouse.functions.columns import ColumnOrName, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def clean_text(
    text: ColumnOrName,
    case_fn: Callable[[Column], Column] | None = None,
    default: str | None = None,
) -> Column:
    """Trim spaces and apply ``case_fn`` (such as ``F.upper``). Null and blank strings become ``default``."""
    trimmed = trim(text)
    return when(trimmed != "", case_fn(trimmed) if case_fn else trimmed).otherwise(
        default
    )


def normalize_codes(
    code: ColumnOrName,
    aliases_by_label: Mapping[str, Sequence[str]],
    fallback: str | None = None,
    ignore_case: bool = False,
) -> Column:
    """Map each known alias to its canonical label. Null and unrecognized codes become ``fallback``."""
    code = lower(code) if ignore_case else as_column(code)
    labels = [
        when(
            code.isin([alias.lower() if ignore_case else alias for alias in aliases]),
            label,
        )
        for label, aliases in aliases_by_label.items()
    ]
    return coalesce(*labels, lit(fallback))


def null_outside(value: ColumnOrName, low: int, high: int | None = None) -> Column:
    """Replace values outside the inclusive bounds with null. If ``high`` is None, there is no upper bound."""
    value = as_column(value)
    return when(value >= low if high is None else value.between(low, high), value)


def default_outside(
    value: ColumnOrName,
    low: int,
    high: int,
    if_null: int | None,
    if_invalid: int | None,
) -> Column:
    """Replace nulls with ``if_null`` and values outside the inclusive bounds with ``if_invalid``."""
    value = as_column(value)
    return (
        when(value.isNull(), if_null)
        .when(value.between(low, high), value)
        .otherwise(if_invalid)
    )


def clamp_min(value: ColumnOrName, min_value: int) -> Column:
    """Clamp values to at least ``min_value``. Nulls also become ``min_value``."""
    return greatest(as_column(value), lit(min_value))


@dataclass(frozen=True)
class Bands:
    """Contiguous numeric ranges for binning. ``starts`` maps each label to its inclusive lower bound."""

    starts: Mapping[str, int]
    unknown: str = "Unknown"

    def label(self, value: ColumnOrName) -> Column:
        """Return the value's band label, or ``unknown`` for nulls and values below the lowest band."""
        value = as_column(value)
        bands_desc = sorted(self.starts, key=self.starts.get, reverse=True)
        return coalesce(
            *(when(value >= self.starts[band], band) for band in bands_desc),
            lit(self.unknown)
        )
