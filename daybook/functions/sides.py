"""Column expressions for an account's balance sheet side (asset or liability)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two valid values of char_type: "А" for an asset and "П" for a liability. They are written as
# named Unicode escapes to prevent confusion with Latin look-alikes.
ASSET_CODE = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY_CODE = "\N{CYRILLIC CAPITAL LETTER PE}"

# The sign of a debit's effect on the balance.
ASSET_SIGN = 1
LIABILITY_SIGN = -1


def side_sign(char_type: Column) -> Column:
    """Map ``char_type`` to ``ASSET_SIGN`` or ``LIABILITY_SIGN``, or to null for any other code."""
    return F.when(char_type == ASSET_CODE, ASSET_SIGN).when(
        char_type == LIABILITY_CODE, LIABILITY_SIGN
    )


def side_name(sign: Column) -> Column:
    """Map a side sign to 'asset', 'liability' or 'unknown'."""
    return (
        F.when(sign == ASSET_SIGN, "asset")
        .when(sign == LIABILITY_SIGN, "liability")
        .otherwise("unknown")
    )


def signed_amount(sign: Column, amount: Column) -> Column:
    """Return the amount for an asset, its negation for a liability, and null for an unknown side."""
    return F.when(sign == ASSET_SIGN, amount).when(sign == LIABILITY_SIGN, -amount)
