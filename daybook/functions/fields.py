"""Strict parsers for the fields of a raw input line. Each returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT_TYPE

# Accepted formats. Anchored with \z because $ would also match before a trailing newline.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
ACCOUNT_PATTERN = r"\A[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,15}([.,][0-9]{1,8})?\z"
BOM_OR_CR_PATTERN = r"\A\x{FEFF}|\r\z"
BLANK_LINE_PATTERN = r"\A\x{FEFF}? *+\r?\z"
HEADER_LINE_PATTERN = r"(?i)\A\x{FEFF}? *+oper_date *+(;|\r?\z)"


def classify_non_data_line(line: Column) -> Column:
    """Return 'blank' or 'header' for a non-data line, otherwise null."""
    return F.when(line.isNull() | line.rlike(BLANK_LINE_PATTERN), "blank").when(
        line.rlike(HEADER_LINE_PATTERN), "header"
    )


def split_fields(line: Column) -> Column:
    """Split a semicolon-delimited line into fields. Quoting is not supported."""
    return F.split(F.regexp_replace(line, BOM_OR_CR_PATTERN, ""), ";", -1)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or dd.MM.yyyy format."""
    iso_text = F.regexp_replace(text, DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(iso_text.rlike(ISO_DATE_PATTERN), iso_text.try_cast("date"))


def parse_account(text: Column) -> Column:
    """Parse an account key of up to 18 digits."""
    return F.when(text.rlike(ACCOUNT_PATTERN), text.try_cast("long"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal point or comma. It must fit the marts' amount type without rounding."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.translate(text, ",", ".").try_cast(AMOUNT_TYPE)
    )
