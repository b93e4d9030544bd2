"""Decoders for the coded fields of trip lines and for weather station ids.

Every decoder is a map lookup built into the plan (``create_map`` + ``try_element_at``), so it stays
inside whole-stage code generation. Unknown codes decode to null rather than failing the job.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip files: numeric codes and the names they stand for; the names
# themselves pass through unchanged (case-sensitive, untrimmed).
VENDOR_CODES = {"1": "CMT", "2": "VTS", "3": "DDS", "CMT": "CMT", "VTS": "VTS", "DDS": "DDS"}

# Rate codes 1-6, matched on the integer value of the text.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Store-and-forward flag spellings (exact text).
STORE_FLAG_CODES = {"1": "Stored", "Y": "Stored", "0": "Not a stored", "N": "Not a stored"}

# Payment type spellings, matched after trimming white space and upper-casing.
PAYMENT_CODES = {
    "1": "Credit card", "CRE": "Credit card", "CREDIT": "Credit card", "CRD": "Credit card",
    "2": "Cash", "CAS": "Cash", "CASH": "Cash", "CSH": "Cash",
    "3": "No charge", "NO CHARGE": "No charge", "NO": "No charge", "NOC": "No charge",
    "4": "Dispute", "DIS": "Dispute", "DISPUTE": "Dispute",
    "5": "Unknown", "NA": "Unknown", "UNK": "Unknown",
    "6": "Voided trip",
}

# Weather station ids (USAF) of the study and the station names used in every table.
STATION_BY_USAF = {
    "725053": "Central Park",
    "725033": "Central Park",
    "725030": "La Guardia",
    "744860": "JFK",
}


def _lookup(mapping: dict, key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, key)


def decode_vendor(c: Column) -> Column:
    """Vendor code or name to the vendor name; anything else is null."""
    return _lookup(VENDOR_CODES, c)


def decode_rate(c: Column) -> Column:
    """Rate code text that is an integer 1-6 to its rate name; anything else is null."""
    return _lookup(RATE_CODES, c.try_cast("int"))


def decode_store_flag(c: Column) -> Column:
    """Store-and-forward flag to ``Stored`` / ``Not a stored``; anything else is null."""
    return _lookup(STORE_FLAG_CODES, c)


def decode_payment(c: Column) -> Column:
    """Payment type text, ignoring case and surrounding white space, to its payment name."""
    return _lookup(PAYMENT_CODES, F.upper(F.trim(c)))


def station_alias(usaf: Column) -> Column:
    """Weather station USAF id to the study's station name; other ids are null."""
    return _lookup(STATION_BY_USAF, usaf)
