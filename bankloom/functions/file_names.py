"""Build and parse snapshot file names: ``<kind>_<bank>_<yyyyMMddHHmmss>.json``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extension for each kind of landed file.
FILE_EXTENSIONS = {
    "transactions": "json",
    "liabilities": "json",
    "recurring_transactions": "json",
    "accounts": "json",
    "investments_holdings": "json",
    "investments_transactions": "json",
    "asset_report": "json",
    "categories": "json",
    "enriched": "json",
    "statement": "csv",
}
KINDS_WITHOUT_BANK = ("asset_report", "categories", "enriched")

_KIND_PATTERN = "(?s)^({})".format(
    "|".join(
        rf"{kind}(?=_.*\.{extension}\z)" for kind, extension in FILE_EXTENSIONS.items()
    )
)


def is_of_kind(name_column: str, kinds: Iterable[str]) -> Column:
    """Build a predicate matching file names of the given kinds, in a form that supports pushdown to file scans."""
    predicates = (
        f"startswith({name_column}, '{kind}_') AND endswith({name_column}, '.{FILE_EXTENSIONS[kind]}')"
        for kind in kinds
    )
    return F.expr(" OR ".join(predicates))


def parse_file_kind(file_name: Column | str) -> Column:
    """Extract the kind prefix from a file name, or return null for an unrecognised file."""
    return F.regexp_substr(file_name, F.lit(_KIND_PATTERN))


def parse_file_bank(file_name: Column | str) -> Column:
    """Extract the bank name between the kind and the last underscore. Bank names may contain underscores."""
    pattern = _KIND_PATTERN + "_(.*)_"
    has_bank = F.regexp_like(file_name, F.lit(pattern)) & ~parse_file_kind(
        file_name
    ).isin(*KINDS_WITHOUT_BANK)
    return F.when(has_bank, F.regexp_extract(file_name, pattern, 2))


def parse_file_timestamp(file_name: Column | str) -> Column:
    """Parse the 14-digit timestamp before the file extension, or return null if it is missing or invalid."""
    digits = F.regexp_extract(file_name, r"_((?!0000)[0-9]{14})\.(?:json|csv)\z", 1)
    iso_timestamp = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    return iso_timestamp.try_cast("TIMESTAMP_NTZ")


def snapshot_name(kind: Column, bank: Column, fetched_at: Column) -> Column:
    """Build the snapshot file name from the kind, bank and fetch timestamp."""
    digits = F.substring(
        F.regexp_replace(fetched_at.cast("STRING"), "[^0-9]", ""), 1, 14
    )
    return F.concat(F.concat_ws("_", kind, bank, digits), F.lit(".json"))
