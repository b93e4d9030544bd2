"""Trip cleaning: from raw yellow-cab lines of drifting layouts to located, screened trips.

Chain (each step a function of DataFrames, composed with ``DataFrame.transform``)::

    trip lines -> tag_yellow_period -> split_fields -> harmonize -> locate_trip_zones  (clean)
               -> screen (absolute amounts, dated surcharge, box, ranges, station)     (screen)

Every line keeps its identity through the chain, so the rejected lines and the first reason each
was dropped come from the same rules as the kept rows (:func:`rejected_trip_lines`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.functions.codes import decode_payment, decode_rate, decode_store_flag, decode_vendor
from citylink.functions.parse import cap_passengers, lenient_int, parse_datetime
from citylink.operators.lookup import checked_broadcast, compute_once, first_per_key
from citylink.operators.stations import nearest_station
from citylink.operators.zones import locate_zone

YELLOW_FILE = r"yellow_tripdata_(\d{4})-(\d{2})"

TRIP_COLUMNS = [
    "vendor_name", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "rate_code", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "pickup_location_id", "dropoff_location_id", "year", "month",
]
SCREENED_COLUMNS = TRIP_COLUMNS + ["station"]
AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]


@dataclass(frozen=True)
class TripLayout:
    """Field positions (0-based) of one layout of the yellow trip files.

    ``first`` and ``last`` are periods ``yyyymm``. Coordinates are given before July 2016, zone
    ids after; a missing position means the column is absent in that layout.
    """

    first: int
    last: int
    n_fields: int
    pos: dict = field(default_factory=dict)


_COMMON = {"vendor": 0, "pickup": 1, "dropoff": 2, "passengers": 3, "distance": 4}
_COORDS = dict(_COMMON, pickup_lon=5, pickup_lat=6, rate=7, flag=8, dropoff_lon=9,
               dropoff_lat=10, payment=11, fare=12, extra=13, mta_tax=14, tip=15, tolls=16)
_ZONES = dict(_COMMON, rate=5, flag=6, pickup_zone=7, dropoff_zone=8, payment=9, fare=10,
              extra=11, mta_tax=12, tip=13, tolls=14, surcharge=15, total=16)

# The four accepted layouts of yellow trip files: period range, field count, positions.
DEFAULT_LAYOUTS = (
    TripLayout(0, 201412, 18, dict(_COORDS, total=17)),
    TripLayout(201501, 201606, 19, dict(_COORDS, surcharge=17, total=18)),
    TripLayout(201607, 201612, 19, dict(_ZONES)),
    TripLayout(201701, 201712, 17, dict(_ZONES)),
)
# Periods whose pickup and drop-off zones come from the nearest grid point.
COORDINATE_PERIODS_END = 201606


def tag_yellow_period(lines: DataFrame) -> DataFrame:
    """Keep lines of yellow trip files and add ``year``/``month`` from the file name."""
    return (lines.where(F.col("source_file").rlike(YELLOW_FILE))
            .withColumn("year", F.regexp_extract("source_file", YELLOW_FILE, 1).try_cast("int"))
            .withColumn("month", F.regexp_extract("source_file", YELLOW_FILE, 2).try_cast("int")))


def line_status(layouts=DEFAULT_LAYOUTS) -> Column:
    """Reason a tagged line cannot be parsed: 'blank', 'header', 'width', or null when it can.

    Needs ``line``, ``fields`` (split on every comma), ``year`` and ``month``.
    """
    period = F.col("year") * 100 + F.col("month")
    expected = None
    for lay in layouts:
        cond = period.between(lay.first, lay.last)
        expected = (F.when(cond, F.lit(lay.n_fields)) if expected is None
                    else expected.when(cond, F.lit(lay.n_fields)))
    return (F.when(F.col("line") == "", F.lit("blank"))
            .when(F.lower(F.get(F.col("fields"), 0)).startswith("vendor"), F.lit("header"))
            .when(F.coalesce(F.size("fields") != expected, F.lit(True)), F.lit("width")))


def split_fields(tagged: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """Split each line on every comma (no quoting) and add ``status`` and ``layout``."""
    period = F.col("year") * 100 + F.col("month")
    layout = None
    for i, lay in enumerate(layouts):
        cond = period.between(lay.first, lay.last)
        layout = F.when(cond, F.lit(i)) if layout is None else layout.when(cond, F.lit(i))
    split = compute_once(tagged, fields=F.split(F.col("line"), ",", -1), layout=layout,
                         __pos=canonical_positions(layouts, layout))
    return compute_once(split, status=line_status(layouts))


FIELD_NAMES = ["vendor", "pickup", "dropoff", "passengers", "distance", "pickup_lon",
               "pickup_lat", "rate", "flag", "dropoff_lon", "dropoff_lat", "payment", "fare",
               "extra", "mta_tax", "tip", "tolls", "surcharge", "total", "pickup_zone",
               "dropoff_zone"]


def canonical_positions(layouts=DEFAULT_LAYOUTS, layout: Column | None = None) -> Column:
    """Positions of the :data:`FIELD_NAMES` in the row's layout (-1 where the layout lacks a
    field). A small literal lookup, so reading a field stays a cheap expression wherever the
    optimizer moves it."""
    layout = F.col("layout") if layout is None else layout
    expr = None
    for i, lay in enumerate(layouts):
        arr = F.array(*[F.lit(lay.pos.get(n, -1)) for n in FIELD_NAMES])
        cond = layout == i
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def _field(name: str) -> Column:
    """Text of a named field of the row's layout (null where the layout lacks it)."""
    pos = F.get(F.col("__pos"), FIELD_NAMES.index(name))
    return F.when(pos >= 0, F.get(F.col("fields"), pos))


def arrange_fields(split: DataFrame) -> DataFrame:
    """Put the ``fields`` of every line in the order of :data:`FIELD_NAMES`, null where its layout lacks one.

    After that, reading a field takes no lookup of its position. This keeps the code that Spark generates for
    :func:`harmonize` and the steps behind it short enough for the JVM to compile it, which it doesn't do beyond 8000 bytes.
    """
    arranged = compute_once(split, __arranged=F.array(*[_field(name) for name in FIELD_NAMES]))
    return (arranged.withColumns({"fields": F.col("__arranged"), "__pos": F.array(*[F.lit(i) for i in range(len(FIELD_NAMES))])})
            .drop("__arranged"))


NUMBERS = ["distance", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "fare", "extra",
           "mta_tax", "tip", "tolls", "surcharge", "total"]


def harmonize(split: DataFrame, layouts=DEFAULT_LAYOUTS, keep: tuple = ()) -> DataFrame:
    """Map every parseable line onto the 23-column trip schema, typed and decoded.

    Codes decode to names (unknown codes give null), numeric text that is empty, unparsable or
    NaN gives null, passenger counts above 9 give null, times must be 'yyyy-MM-dd HH:mm:ss'.
    The surcharge is 0.0 in layouts that lack it. Zone ids are read only where the layout has
    them. ``keep`` names extra input columns to carry along.
    """
    def f(name):
        return _field(name)

    # Read once for each line: the screening rules use most numbers, and would parse them again.
    texts = F.array(*[f(name) for name in NUMBERS])
    split = compute_once(split, __numbers=F.transform(F.transform(texts, lambda t: t.try_cast("double")), lambda d: F.when(~F.isnan(d), d)))

    def number(name):
        return F.get("__numbers", NUMBERS.index(name))

    surcharge = F.coalesce(number("surcharge"),
                           F.when(f("surcharge").isNull(), F.lit(0.0)))
    return split.select(
        decode_vendor(f("vendor")).alias("vendor_name"),
        parse_datetime(f("pickup")).alias("pickup_datetime"),
        parse_datetime(f("dropoff")).alias("dropoff_datetime"),
        cap_passengers(lenient_int(f("passengers"))).alias("passenger_count"),
        number("distance").alias("trip_distance"),
        number("pickup_lon").alias("pickup_longitude"),
        number("pickup_lat").alias("pickup_latitude"),
        decode_rate(f("rate")).alias("rate_code"),
        decode_store_flag(f("flag")).alias("store_and_fwd_flag"),
        number("dropoff_lon").alias("dropoff_longitude"),
        number("dropoff_lat").alias("dropoff_latitude"),
        decode_payment(f("payment")).alias("payment_type"),
        number("fare").alias("fare_amount"),
        number("extra").alias("extra"),
        number("mta_tax").alias("mta_tax"),
        number("tip").alias("tip_amount"),
        number("tolls").alias("tolls_amount"),
        surcharge.alias("improvement_surcharge"),
        number("total").alias("total_amount"),
        lenient_int(f("pickup_zone")).alias("pickup_location_id"),
        lenient_int(f("dropoff_zone")).alias("dropoff_location_id"),
        "year", "month", *keep,
    )


def harmonize_trip_lines(lines: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """Yellow trip lines of every layout as one typed table (no location step)."""
    split = split_fields(tag_yellow_period(lines), layouts)
    return harmonize(split.where(F.col("status").isNull()), layouts).select(*TRIP_COLUMNS)


def locate_trip_zones(trips: DataFrame, grid: DataFrame,
                      coordinate_periods_end: int = COORDINATE_PERIODS_END) -> DataFrame:
    """Give trips of coordinate periods the zone of the nearest grid point at both ends.

    Later periods keep the zone ids of the text. Rows are never dropped or merged.
    """
    coords = (F.col("year") * 100 + F.col("month")) <= coordinate_periods_end
    located = locate_zone(trips, grid, "pickup_longitude", "pickup_latitude", "__pu", when=coords)
    located = locate_zone(located, grid, "dropoff_longitude", "dropoff_latitude", "__do",
                          when=coords, seldom_read=True)
    return (located
            .withColumn("pickup_location_id",
                        F.when(coords, F.col("__pu")).otherwise(F.col("pickup_location_id")))
            .withColumn("dropoff_location_id",
                        F.when(coords, F.col("__do")).otherwise(F.col("dropoff_location_id")))
            .drop("__pu", "__do"))


def clean_trips(lines: DataFrame, grid: DataFrame, keep: tuple = ()) -> DataFrame:
    """Harmonised yellow trips located to pickup and drop-off zones on the zone grid."""
    split = split_fields(tag_yellow_period(lines))
    trips = harmonize(split.where(F.col("status").isNull()), keep=keep)
    return locate_trip_zones(trips, grid).select(*TRIP_COLUMNS, *keep)


# --- screening -------------------------------------------------------------------------------

# City box for trip ends (degrees, strict bounds) and the upper bounds of the range rules.
CITY_BOX = {"lon": (-74.3, -73.0), "lat": (40.0, 41.0)}
RANGE_LIMITS = {"fare_amount": 500, "extra": 100, "mta_tax": 100, "tip_amount": 200,
                "tolls_amount": 100, "total_amount": 1000}
MAX_DISTANCE = 100
SURCHARGE_FROM_YEAR, SURCHARGE_BEFORE, SURCHARGE_AFTER = 2015, 0.0, 0.3
BOX_LAST_YEAR = 2015  # partitions up to this year are screened by box and nearest station


def absolute_amounts(df: DataFrame, cols=AMOUNTS) -> DataFrame:
    """Take the absolute value of every amount column."""
    return df.withColumns({c: F.abs(F.col(c)) for c in cols})


def apply_dated_surcharge(df: DataFrame) -> DataFrame:
    """Overwrite the improvement surcharge by pickup year: 0.0 before 2015, else 0.3."""
    before = F.year("pickup_datetime") < SURCHARGE_FROM_YEAR
    return df.withColumn("improvement_surcharge",
                         F.when(F.coalesce(before, F.lit(False)), F.lit(SURCHARGE_BEFORE))
                         .otherwise(F.lit(SURCHARGE_AFTER)))


def in_city_box(df_lon: Column, df_lat: Column) -> Column:
    """True when every non-null coordinate lies strictly inside the city box (nulls pass)."""
    (x0, x1), (y0, y1) = CITY_BOX["lon"], CITY_BOX["lat"]
    ok_x = df_lon.isNull() | ((df_lon > x0) & (df_lon < x1))
    ok_y = df_lat.isNull() | ((df_lat > y0) & (df_lat < y1))
    return ok_x & ok_y


def passes_ranges() -> Column:
    """The range rules; a null value fails."""
    cond = (F.col("trip_distance") > 0) & (F.col("trip_distance") < MAX_DISTANCE)
    for c, hi in RANGE_LIMITS.items():
        cond = cond & (F.col(c) < hi)
    return F.coalesce(cond, F.lit(False))


def station_lookup(station_map: DataFrame) -> DataFrame:
    """Zone-to-station map with one row per zone id (alphabetically first station)."""
    return checked_broadcast(first_per_key(station_map, "zone_id", "station")
                             .withColumnRenamed("zone_id", "__map_zone")
                             .withColumnRenamed("station", "__map_station"))


def screen(clean: DataFrame, station_map: DataFrame) -> DataFrame:
    """Screen cleaned trips and attach the station; adds ``reject`` ('box', 'range', 'station').

    Rows with a null ``reject`` are the screened trips.
    """
    early = F.col("year") <= BOX_LAST_YEAR
    box_ok = (in_city_box(F.col("pickup_longitude"), F.col("pickup_latitude"))
              & in_city_box(F.col("dropoff_longitude"), F.col("dropoff_latitude")))
    df = apply_dated_surcharge(absolute_amounts(clean))
    df = df.join(station_lookup(station_map),
                 F.col("pickup_location_id") == F.col("__map_zone"), "left")
    station = F.when(early, nearest_station(F.col("pickup_longitude"), F.col("pickup_latitude"))) \
        .otherwise(F.col("__map_station"))
    reject = (F.when(early & ~box_ok, F.lit("box"))
              .when(~passes_ranges(), F.lit("range"))
              .when(~early & F.col("__map_station").isNull(), F.lit("station")))
    return df.withColumn("station", station).withColumn("reject", reject) \
        .drop("__map_zone", "__map_station")


def screen_trips(lines: DataFrame, grid: DataFrame, station_map: DataFrame) -> DataFrame:
    """Cleaned trips that pass screening, with their weather station."""
    located = clean_trips(lines, grid)
    return screen(located, station_map).where(F.col("reject").isNull()).select(*SCREENED_COLUMNS)


def read_trip_lines(lines: DataFrame, grid: DataFrame) -> DataFrame:
    """Every yellow line once: the located trip read from it, the line itself and its ``status``.

    Lines without a status are the clean trips.
    """
    fields = arrange_fields(split_fields(tag_yellow_period(lines)))
    read = harmonize(fields, keep=("source_file", "line", "status"))
    return locate_trip_zones(read, grid)


def judge(read: DataFrame, station_map: DataFrame) -> DataFrame:
    """Lines of :func:`read_trip_lines` screened, each with the first ``reason`` to drop it.

    Lines without a reason are the screened trips.
    """
    return screen(read, station_map).select(*SCREENED_COLUMNS, "source_file", "line", F.coalesce("status", "reject").alias("reason"))


def judge_trip_lines(lines: DataFrame, grid: DataFrame, station_map: DataFrame) -> DataFrame:
    """Every yellow line with its trip and the first reason to drop it, in one pass."""
    return judge(read_trip_lines(lines, grid), station_map)


def rejected_trip_lines(lines: DataFrame, grid: DataFrame, station_map: DataFrame) -> DataFrame:
    """Every yellow line that yields no screened trip, with the first reason that applies."""
    return (judge_trip_lines(lines, grid, station_map).where(F.col("reason").isNotNull())
            .select("source_file", "line", "reason"))


# --- audits ----------------------------------------------------------------------------------

def trip_code_decoding(lines: DataFrame, layouts=DEFAULT_LAYOUTS) -> DataFrame:
    """How every raw vendor, rate, store-flag and payment text of kept lines decodes, with counts."""
    split = split_fields(tag_yellow_period(lines), layouts).where(F.col("status").isNull())

    def f(name):
        return _field(name)

    raw = split.select(F.explode(F.array(
        F.struct(F.lit("vendor").alias("field"), f("vendor").alias("raw")),
        F.struct(F.lit("rate_code").alias("field"), f("rate").alias("raw")),
        F.struct(F.lit("store_flag").alias("field"), f("flag").alias("raw")),
        F.struct(F.lit("payment").alias("field"), f("payment").alias("raw")),
    )).alias("c")).select("c.field", "c.raw")
    counted = raw.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n_lines"))
    decoded = (F.when(F.col("field") == "vendor", decode_vendor(F.col("raw")))
               .when(F.col("field") == "rate_code", decode_rate(F.col("raw")))
               .when(F.col("field") == "store_flag", decode_store_flag(F.col("raw")))
               .otherwise(decode_payment(F.col("raw"))))
    return counted.select("field", "raw", decoded.alias("decoded"), "n_lines")


#: Store flags that stand for "not recorded"; they decode to null but are no fault.
ABSENT_STORE_FLAGS = ("", " ", "*", "2")
FAULTS = ("bad_vendor", "bad_store_flag", "bad_payment", "bad_time", "bad_passengers")


def check_trip_files(lines: DataFrame) -> DataFrame:
    """Per yellow file: lines kept, lines of a wrong width, and kept lines with values that the
    cleaning rules don't know. A file passes when it has no such value."""
    split = split_fields(tag_yellow_period(lines))
    kept = F.col("status").isNull()
    flag = _field("flag")
    faults = {
        "bad_vendor": decode_vendor(_field("vendor")).isNull(),
        "bad_store_flag": decode_store_flag(flag).isNull() & ~F.coalesce(flag.isin(*ABSENT_STORE_FLAGS), F.lit(False)),
        "bad_payment": decode_payment(_field("payment")).isNull(),
        "bad_time": parse_datetime(_field("pickup")).isNull() | parse_datetime(_field("dropoff")).isNull(),
        "bad_passengers": ~F.coalesce(F.trim(_field("passengers")).rlike(r"\A[+-]?[0-9]+\z"), F.lit(False)),
    }
    counts = split.groupBy("source_file").agg(
        F.count_if(kept).alias("n_lines"), F.count_if(F.col("status") == "width").alias("n_wrong_width"),
        *[F.count_if(kept & faults[name]).alias(name) for name in FAULTS])
    return counts.withColumn("passes", sum((F.col(name) for name in FAULTS), F.lit(0)) == 0)


def require_known_values(lines: DataFrame, name_at_most: int = 20) -> None:
    """Raise ``ValueError`` if a yellow file fails :func:`check_trip_files`; names some of them."""
    failing = check_trip_files(lines).where(~F.col("passes")).orderBy("source_file").limit(name_at_most).collect()
    if failing:
        found = "; ".join(f"{r.source_file} ({', '.join(f'{name} {r[name]}' for name in FAULTS if r[name])})" for r in failing)
        raise ValueError(f"trip files with unknown values: {found}")


def header_drift(lines: DataFrame) -> DataFrame:
    """Header column names by position for every trip file header line, all fleets."""
    first = F.lower(F.trim(F.split(F.col("line"), ",", 2).getItem(0)))
    headers = lines.where(first.startswith("vendor") | first.startswith("dispatching"))
    parts = F.split(F.col("line"), ",", -1)
    return headers.select(
        "source_file",
        F.regexp_extract("source_file", r"([^/]*)_tripdata_", 1).alias("fleet"),
        F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1).alias("period"),
        F.size(parts).alias("n_fields"),
        F.posexplode(parts).alias("position", "name"),
    ).select("source_file", "fleet", "period", F.col("position").cast("int"),
             F.regexp_replace("name", r"^\s+|\s+$", "").alias("column_name"), "n_fields")


# --- repairs and samples -----------------------------------------------------------------------

REPAIR_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge"]


def repair_consistent_signs(trips: DataFrame, parts=REPAIR_PARTS,
                            total: str = "total_amount") -> DataFrame:
    """Flip the signs of a trip's amounts only when they are all negative yet consistent.

    In exact cents (null parts count 0): the total is negative, no part is positive and the parts
    add up to the total. Such rows get every non-null amount negated; ``sign_repaired`` marks them.
    A row with an amount too large for cents is left as it is.
    """
    def cents(c):
        exact = F.col(c).try_cast("decimal(20,2)")
        return F.when(F.col(c).isNull(), F.lit(0).cast("decimal(20,2)")).otherwise(exact)

    parts_sum = cents(parts[0])
    for c in parts[1:]:
        parts_sum = parts_sum + cents(c)
    no_positive = F.lit(True)
    for c in parts:
        no_positive = no_positive & (cents(c) <= 0)
    repaired = F.coalesce((F.col(total) < 0) & no_positive
                          & (parts_sum == F.col(total).try_cast("decimal(20,2)")), F.lit(False))
    out = trips.withColumn("sign_repaired", repaired)
    return out.withColumns({c: F.when(F.col("sign_repaired"), -F.col(c)).otherwise(F.col(c))
                            for c in parts + [total]})


SAMPLE_FRACTION, SAMPLE_SEED = 0.001, 20170601


def sample_stored_rows(table: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row of a stored table independently with probability ``fraction``.

    The draw is a seeded hash of the row's file, with its partition folders, and its place in the
    file. So it is the same on any cluster, and repeated rows are drawn one by one.
    """
    scale = 1 << 40
    file = F.regexp_extract("_metadata.file_path", r"((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    return table.where(F.pmod(place, F.lit(scale)) < int(fraction * scale))
