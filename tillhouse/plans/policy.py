"""The cleaning policy definition and the transformations shared by the policies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from tillhouse.feed import DATE_FIELDS, LINEAGE_FIELDS, RAW_FIELDS, TEXT_FIELDS
from tillhouse.functions.cleansing import normalize_codes
from tillhouse.functions.keys import hash_sequence_timestamp, row_hash
from tillhouse.operators.casting import cast_columns, parse_dates
from tillhouse.operators.expectations import (
    Expectation,
    expect_or_drop,
    expectation_report,
    quarantine,
)

# Trailing columns of every silver table: source lineage and the row hash used as a tie-breaker.
PROVENANCE = (*LINEAGE_FIELDS, "row_hash")

# Hash order is uncorrelated with business values, so it gives a uniform, deterministic sample.
SAMPLE_ORDER = ("row_hash", *LINEAGE_FIELDS)

HIGH_PRECISION_PRICE_TYPE = "decimal(18,4)"
HIGH_PRECISION_DISCOUNT_TYPE = "decimal(9,4)"
VALID_AGE_RANGE = (0, 120)
PERCENT_RANGE = (0, 100)


@dataclass(frozen=True)
class CleaningPolicy:
    """A row-level transformation from bronze strings to silver rows, for batch or streaming input.

    ``clean`` casts and enriches every row and never fails on bad data. It preserves each original string as
    ``raw_<field>``, so ``rules`` can validate the raw or the cleaned value. Policies never deduplicate.
    """

    name: str
    clean: Callable[[DataFrame], DataFrame]
    rules: Sequence[Expectation]
    columns: Sequence[str]
    net_column: str = "net_amount"

    def silver(self, bronze_df: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass every drop rule. Each field is parsed once, even if a rule references it."""
        return expect_or_drop(
            self.clean(bronze_df), self.rules, push_down=False
        ).selectExpr(*self.columns)

    def rejects(self, bronze_df: DataFrame) -> DataFrame:
        """Return the rejected rows with their raw values and the rules they failed."""
        return with_raw_text(quarantine(self.clean(bronze_df), self.rules)).select(
            *RAW_FIELDS, "source_file", "ingested_at", "broken_rules"
        )

    def rule_counts(
        self, bronze_df: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the cleaned rows that pass and fail each rule, evaluating every rule against all rows."""
        return expectation_report(self.clean(bronze_df), self.rules, group_by)


def parse_fields(
    bronze_df: DataFrame,
    price_type: str = HIGH_PRECISION_PRICE_TYPE,
    discount_type: str = HIGH_PRECISION_DISCOUNT_TYPE,
    exact_dates: bool = False,
) -> DataFrame:
    """Add a row hash and parse numeric and date fields, preserving the original strings as ``raw_<field>``."""
    typed_df = cast_columns(
        _with_raw_fields_and_hash(bronze_df), _number_types(price_type, discount_type)
    )
    return parse_dates(typed_df, DATE_FIELDS, exact_dates)


def cast_feed(bronze_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the feed without applying rules. ``failed_fields`` counts cast failures; ``strict`` raises on the first."""
    types = {
        **_number_types(HIGH_PRECISION_PRICE_TYPE, HIGH_PRECISION_DISCOUNT_TYPE),
        **dict.fromkeys(DATE_FIELDS, "date"),
    }
    failure_count = sum(
        (col(f"raw_{name}").isNotNull() & col(name).isNull()).cast("int")
        for name in types
    )
    typed_df = cast_columns(_with_raw_fields_and_hash(bronze_df), types, strict)
    return typed_df.select(
        *RAW_FIELDS, failure_count.alias("failed_fields"), *PROVENANCE
    )


def with_raw_text(cleaned_df: DataFrame) -> DataFrame:
    """Replace the cleaned fields with their original raw strings."""
    return cleaned_df.withColumns({name: col(f"raw_{name}") for name in RAW_FIELDS})


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every text field."""
    return df.withColumns({name: trim(name) for name in TEXT_FIELDS})


def gender_label(
    male: str, female: str, other: str | None, ignore_case: bool = True
) -> Column:
    """Normalize gender codes: map M/Male to ``male``, F/Female to ``female``, and anything else to ``other``."""
    return normalize_codes(
        trim("gender"),
        {male: ("M", "Male"), female: ("F", "Female")},
        other,
        ignore_case,
    )


def order_sequence() -> Column:
    """Return a hash-derived sequencing timestamp within the order date. Expects the output of :func:`parse_fields`."""
    return hash_sequence_timestamp("order_date", [f"raw_{name}" for name in RAW_FIELDS])


def _with_raw_fields_and_hash(bronze_df: DataFrame) -> DataFrame:
    raw_columns = {f"raw_{name}": col(name) for name in RAW_FIELDS}
    return bronze_df.withColumns(
        {**raw_columns, "row_hash": row_hash(list(raw_columns.values()))}
    )


def _number_types(price_type: str, discount_type: str) -> dict[str, str]:
    return {
        "transaction_id": "bigint",
        "customer_age": "int",
        "quantity": "int",
        "unit_price": price_type,
        "discount_pct": discount_type,
    }
