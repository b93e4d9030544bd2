"""Column expressions used across the cleaning jobs: decoders, lenient parsers and time keys."""

from citylink.functions.codes import (
    PAYMENT_CODES, RATE_CODES, STORE_FLAG_CODES, VENDOR_CODES, STATION_BY_USAF,
    decode_payment, decode_rate, decode_store_flag, decode_vendor, station_alias,
)
from citylink.functions.parse import (
    cap_passengers, lenient_double, lenient_int, null_if_empty, parse_datetime,
    parse_us_date, repair_datetime,
)
from citylink.functions.timekeys import epoch_seconds, epoch_seconds_text, floor_hour
