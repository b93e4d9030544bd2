"""Complaint cleaning: quoted CSV lines to typed, dated, located complaints.

Lines are parsed with quote awareness (``"`` quotes, ``""`` escapes), screened on their dates,
typed, and located to the nearest zone-grid point and the nearest weather station. Repeated lines
stay repeated: the historic and current extracts overlap and every copy is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.functions.parse import (
    lenient_double, null_if_empty, parse_us_date, repair_datetime,
)
from citylink.operators.lookup import compute_once
from citylink.operators.stations import nearest_station
from citylink.operators.zones import locate_zone

# A comma separates fields only when an even number of quotes follows it. Read backwards, that is a
# comma outside of quotes, so fields are taken from the reversed line, in one pass without look-ahead.
_REVERSED_FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^"]*+)?+)'
N_FIELDS = 23
HEADER_FIRST_FIELD = "CMPLNT_NUM"

# Raw field names of a complaint line, in order.
RAW_FIELDS = [
    "CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT", "CMPLNT_TO_TM", "RPT_DT",
    "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC",
    "BORO_NM", "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM", "HADEVELOPT",
    "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude",
]
# Clean names of the text fields 6-18, in order.
TEXT_COLUMNS = [
    "offense_code", "offense_description", "pd_code", "pd_description", "completed_code",
    "offense_level", "jurisdiction", "borough", "precinct", "location_description",
    "premises_description", "park_name", "nycha",
]
COMPLAINT_COLUMNS = (["complaint_id", "start_datetime", "end_datetime", "reported_date"]
                     + TEXT_COLUMNS + ["latitude", "longitude", "zone_id", "station"])
DATE_FIELDS = (1, 3, 5)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (quote-aware split, quotes removed) and ``status`` ('header', 'width' or
    null)."""
    backwards = F.regexp_extract_all(F.concat(F.lit(","), F.reverse("line")), F.lit(_REVERSED_FIELD), F.lit(1))
    fields = F.transform(F.reverse(backwards), lambda field: _strip_quotes(F.reverse(field)))
    status = (F.when(F.get(F.col("fields"), 0) == HEADER_FIRST_FIELD, F.lit("header"))
              .when(F.size("fields") < N_FIELDS, F.lit("width")))
    return compute_once(lines, fields=fields).withColumn("status", status)


def _strip_quotes(x: Column) -> Column:
    """A quoted field loses its surrounding quotes and its doubled quotes become single."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(x)


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def implausible_date(c: Column, pivot: int = 17) -> Column:
    """A date text is rejected when empty, or when its century is neither 19 nor 20 while its
    two-digit year exceeds ``pivot`` (a typing slip that cannot be repaired)."""
    century = F.substring(c, 7, 2)
    yy = F.substring(c, 9, 2).try_cast("int")
    bad_century = ~century.isin("19", "20") & F.coalesce(yy > pivot, F.lit(False))
    return F.coalesce(c == "", F.lit(True)) | bad_century


def date_screen(required=DATE_FIELDS) -> Column:
    """True when a parsed line fails the date screen."""
    cond = F.lit(False)
    for i in required:
        cond = cond | implausible_date(_field(i))
    return cond


def type_complaints(parsed: DataFrame, midnight_next_day: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed complaint columns from parsed fields (fields after the 23rd are ignored)."""
    texts = [null_if_empty(_field(6 + i)).alias(name) for i, name in enumerate(TEXT_COLUMNS)]
    return parsed.select(
        null_if_empty(_field(0)).alias("complaint_id"),
        repair_datetime(_field(1), _field(2), midnight_next_day=midnight_next_day).alias("start_datetime"),
        repair_datetime(_field(3), _field(4), midnight_next_day=midnight_next_day).alias("end_datetime"),
        parse_us_date(_field(5)).alias("reported_date"),
        *texts,
        lenient_double(_field(21)).alias("latitude"),
        lenient_double(_field(22)).alias("longitude"),
        *keep,
    )


def locate_complaints(typed: DataFrame, grid: DataFrame) -> DataFrame:
    """Add ``zone_id`` (nearest zone-grid point) and ``station`` (nearest weather station)."""
    located = locate_zone(typed, grid, "longitude", "latitude", "zone_id")
    return located.withColumn("station", nearest_station(F.col("longitude"), F.col("latitude")))


def clean_complaints(lines: DataFrame, grid: DataFrame, midnight_next_day: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed, date-screened, typed and located complaints; one row per kept line.

    A time of 24:00:00 starts the same day, or the next one with ``midnight_next_day``. Columns of
    ``lines`` named in ``keep`` are passed on behind the others.
    """
    parsed = parse_lines(lines)
    kept = parsed.where(F.col("status").isNull() & ~date_screen())
    return locate_complaints(type_complaints(kept, midnight_next_day, keep), grid).select(*COMPLAINT_COLUMNS, *keep)


def rejected_complaint_lines(lines: DataFrame) -> DataFrame:
    """Complaint lines that cleaning drops, with the first reason: 'header', 'width', 'dates'."""
    parsed = parse_lines(lines)
    reason = F.coalesce(F.col("status"), F.when(date_screen(), F.lit("dates")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "line", "reason"))


def parsed_complaint_fields(lines: DataFrame) -> DataFrame:
    """Complaint lines parsed into their 23 named raw text fields, header and short lines out."""
    parsed = parse_lines(lines).where(F.col("status").isNull())
    return parsed.select(*[_field(i).alias(name) for i, name in enumerate(RAW_FIELDS)])
