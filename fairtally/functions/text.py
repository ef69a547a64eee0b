"""Parsing and normalization of warehouse text: Base64 contact details, string ids and null placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    octet_length,
    regexp_replace,
    translate,
    try_validate_utf8,
    unbase64,
    when,
)

# Placeholders that the entry form stores for blank fields.
BLANK_SPELLINGS = ("null", "undefined")
# Every mobile number starts with this digit, and no Base64-encoded number does.
PLAIN_PHONE_PREFIX = "1"

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"
_ADDRESS_WHITESPACE = " \t\r\n\N{IDEOGRAPHIC SPACE}"


def decode_base64(stored: Column) -> Column:
    """Decode padded standard Base64 to UTF-8 text, ignoring whitespace. Return null for invalid Base64 or UTF-8."""
    stripped = regexp_replace(stored, r"[ \t\r\n]", "")
    is_base64 = stripped.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (
        octet_length(stripped) % 4 == 0
    )
    return try_validate_utf8(unbase64(when(is_base64, stripped)).cast("string"))


def readable_phone(stored: Column) -> Column:
    """Return a phone number as plain text, decoding it from Base64 if needed."""
    return when(stored.startswith(PLAIN_PHONE_PREFIX), stored).otherwise(
        decode_base64(stored)
    )


def spelled_id(text: Column) -> Column:
    """Parse ``text`` as a canonical decimal id (no padding, plus sign or leading zeros), or return null."""
    return when(text.rlike(r"\A(?:0|-?[1-9][0-9]{0,18})\z"), text).try_cast("long")


def parse_key(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as an integer. Leading zeros are allowed."""
    return when(text.rlike(r"\A-?[0-9]{1,18}\z"), text).try_cast("long")


def null_if_blank(text: Column) -> Column:
    """Replace blank-field placeholders with null. Empty strings count as values and are preserved."""
    return when(~text.isin(*BLANK_SPELLINGS), text)


def canonical_address(address: Column) -> Column:
    """Normalize an address by removing whitespace and converting full-width digits to ASCII."""
    return translate(address, _FULL_WIDTH_DIGITS + _ADDRESS_WHITESPACE, _ASCII_DIGITS)
