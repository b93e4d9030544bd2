"""Exact nearest-site lookup without pairing every event with every site.

The zone grid (a labelled 200 x 200 raster) and the weather stations are small, fixed tables;
events (trips, complaints) are huge and have no key. The lookup therefore works in two parts:

1. A *tile candidate table* is built from the sites alone. The plane around the sites is cut into
   square tiles of side ``size``. For a tile with centre ``c`` and half-diagonal ``r`` let ``m`` be
   an upper bound on the distance from ``c`` to its nearest site. Any point ``p`` of the tile has
   its nearest site ``s*`` within ``|p - c| + m <= r + m`` of ``p``, hence within ``m + 2r`` of
   ``c``. So the sites within ``m + 2r`` of ``c`` (a few dozen) contain the nearest site of every
   point of the tile, ties included. Of these, a site is left out if another one is nearer to the
   whole tile, which leaves a handful to measure for each event. ``m`` comes from a pyramid of one representative site per
   tile and level, so the build is a handful of equi-joins over the sites, never a cross product.
   Points outside the tiled area (rare garbage coordinates) get the sites that can be nearest from
   their side of it: the outline of the sites, about the square root of their number.
2. Each event computes its tile key, picks up its candidate array through a broadcast equi-join
   (no shuffle of the events) and takes ``array_min`` of ``struct(dist2, ordinal, payload)``:
   least squared distance first, lowest ordinal on ties.

Distances are planar, in the units of the coordinates, written ``dx*dx + dy*dy`` everywhere so that
every engine computes the same doubles and ties break the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.operators.lookup import compute_once

# Largest candidate table (total candidate entries) sent to every task by broadcast.
MAX_BROADCAST_CANDIDATES = 5_000_000
# Tile keys of the four sides outside the tiles.
WEST, EAST, SOUTH, NORTH = -1, -2, -3, -4
# How many tiles around a site are searched for neighbours that shield it from the outside.
SHIELD_TILES = 4
# Brute force: sites per block, and distances held at a time.
PAIRING_SITES, PAIRING_CELLS = 1 << 16, 1 << 20


@dataclass(frozen=True)
class TileLattice:
    """Square tiles of side ``size`` anchored at the sites' south-west corner ``(x0, y0)``.

    Site tiles have indices ``0 <= tx < nx``, ``0 <= ty < ny``; the candidate table also covers a
    margin of ``margin`` tiles on every side, so tile indices run from ``-margin``.
    """

    x0: float
    y0: float
    size: float
    nx: int
    ny: int
    margin: int
    levels: int
    n_sites: int
    first_ordinal: int

    @property
    def width(self) -> int:
        return self.nx + 2 * self.margin

    @property
    def height(self) -> int:
        return self.ny + 2 * self.margin

    def tile_key(self, x: Column, y: Column) -> Column:
        """Tile key of a point: its tile number, a negative number for each side outside the
        tiles, null for no point."""
        lo_x = self.x0 - self.margin * self.size
        lo_y = self.y0 - self.margin * self.size
        hi_x = lo_x + self.width * self.size
        hi_y = lo_y + self.height * self.size
        inside = (x >= F.lit(lo_x)) & (x < F.lit(hi_x)) & (y >= F.lit(lo_y)) & (y < F.lit(hi_y))
        col = F.floor((x - F.lit(lo_x)) / F.lit(self.size))
        row = F.floor((y - F.lit(lo_y)) / F.lit(self.size))
        col = F.least(F.greatest(col, F.lit(0)), F.lit(self.width - 1))
        row = F.least(F.greatest(row, F.lit(0)), F.lit(self.height - 1))
        key = row * F.lit(self.width) + col
        return (F.when(x.isNull() | y.isNull(), F.lit(None).cast("long"))
                .when(inside, key)
                .otherwise(F.when(x < F.lit(lo_x), WEST).when(x >= F.lit(hi_x), EAST)
                           .when(y < F.lit(lo_y), SOUTH).otherwise(NORTH).cast("long")))


def plan_lattice(sites: DataFrame, x: str = "lon", y: str = "lat", sites_per_tile: float = 1.0,
                 margin_fraction: float = 0.25) -> TileLattice:
    """Choose tiles holding about ``sites_per_tile`` sites each, from one aggregate of the sites."""
    row = sites.agg(F.min(x), F.max(x), F.min(y), F.max(y), F.count(F.lit(1)), F.min("ordinal")).first()
    x0, x1, y0, y1, n, first = row
    if not n:
        raise ValueError("the site table is empty")
    w, h = float(x1 - x0), float(y1 - y0)
    if w > 0 and h > 0:
        size = math.sqrt(w * h * sites_per_tile / n)
    else:
        size = max(w, h) * sites_per_tile / n if max(w, h) > 0 else 1.0
    nx = int(math.floor(w / size)) + 1
    ny = int(math.floor(h / size)) + 1
    margin = int(math.ceil(max(nx, ny) * margin_fraction))
    levels = max(1, int(math.ceil(math.log2(max(nx, ny) + margin + 1))) + 1)
    return TileLattice(float(x0), float(y0), size, nx, ny, margin, levels, int(n), int(first))


def _site_tiles(sites: DataFrame, lat: TileLattice, x: str, y: str) -> DataFrame:
    return sites.select(
        F.col(x).alias("sx"), F.col(y).alias("sy"), F.col("ordinal").alias("sord"),
        F.col("payload").alias("spay"),
        F.floor((F.col(x) - F.lit(lat.x0)) / F.lit(lat.size)).alias("stx"),
        F.floor((F.col(y) - F.lit(lat.y0)) / F.lit(lat.size)).alias("sty"),
    )


def build_tile_candidates(sites: DataFrame, lattice: TileLattice, x: str = "lon",
                          y: str = "lat") -> DataFrame:
    """Candidate sites per tile: ``(tile long, cands array<struct<x, y, ordinal, payload>>)``.

    ``sites`` must have columns ``x``, ``y``, ``ordinal`` (unique, the tie-break) and
    ``payload`` (returned with the nearest site). Includes a row for each side outside the tiles.
    """
    spark = sites.sparkSession
    lat = lattice
    st = _site_tiles(sites, lat, x, y)

    # Pyramid of representatives for the upper bound m: per (level, tile) the sites furthest
    # west, east, south and north, so that a representative faces every neighbouring tile.
    pt = F.struct("sx", "sy")
    reps = (st.select("sx", "sy", "stx", "sty",
                      F.explode(F.sequence(F.lit(0), F.lit(lat.levels))).alias("lvl"))
            .groupBy("lvl", F.expr("shiftright(stx, lvl)").alias("px"),
                     F.expr("shiftright(sty, lvl)").alias("py"))
            .agg(F.array(F.min_by(pt, "sx"), F.max_by(pt, "sx"),
                         F.min_by(pt, "sy"), F.max_by(pt, "sy")).alias("reps"))
            .select("lvl", "px", "py", F.explode("reps").alias("rep"))
            .select("lvl", "px", "py", F.col("rep.sx").alias("rx"), F.col("rep.sy").alias("ry")))

    tiles = (spark.range(lat.width * lat.height).withColumnRenamed("id", "tile")
             .withColumn("tx", F.col("tile") % lat.width - lat.margin)
             .withColumn("ty", F.floor(F.col("tile") / lat.width) - lat.margin)
             .withColumn("cx", F.lit(lat.x0) + (F.col("tx") + 0.5) * lat.size)
             .withColumn("cy", F.lit(lat.y0) + (F.col("ty") + 0.5) * lat.size))

    probes = (tiles
              .withColumn("lvl", F.explode(F.sequence(F.lit(0), F.lit(lat.levels))))
              .withColumn("dpx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .withColumn("dpy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .select("tile", "tx", "ty", "cx", "cy", "lvl",
                      (F.expr("shiftright(tx, lvl)") + F.col("dpx")).alias("px"),
                      (F.expr("shiftright(ty, lvl)") + F.col("dpy")).alias("py")))
    bound = (probes.join(reps, ["lvl", "px", "py"])
             .groupBy("tile", "tx", "ty", "cx", "cy")
             .agg(F.min((F.col("cx") - F.col("rx")) * (F.col("cx") - F.col("rx"))
                        + (F.col("cy") - F.col("ry")) * (F.col("cy") - F.col("ry"))).alias("m2")))

    # Search radius m + 2r, with a small allowance for rounding.
    radius = F.sqrt("m2") + F.lit(lat.size * math.sqrt(2.0))
    radius = radius * F.lit(1 + 1e-9) + F.lit(1e-12)
    reach = (F.floor(radius / F.lit(lat.size)) + 1).cast("long")
    lo_x = F.greatest(F.col("tx") - F.col("reach"), F.lit(0))
    hi_x = F.least(F.col("tx") + F.col("reach"), F.lit(lat.nx - 1))
    lo_y = F.greatest(F.col("ty") - F.col("reach"), F.lit(0))
    hi_y = F.least(F.col("ty") + F.col("reach"), F.lit(lat.ny - 1))
    empty = F.array().cast("array<bigint>")
    search = (bound.withColumn("r2", radius * radius).withColumn("reach", reach)
              .withColumn("qx", F.explode(F.when(lo_x <= hi_x, F.sequence(lo_x, hi_x)).otherwise(empty)))
              .withColumn("qy", F.explode(F.when(lo_y <= hi_y, F.sequence(lo_y, hi_y)).otherwise(empty)))
              .select("tile", "cx", "cy", "r2", "qx", "qy"))
    d2c = (F.col("cx") - F.col("sx")) * (F.col("cx") - F.col("sx")) \
        + (F.col("cy") - F.col("sy")) * (F.col("cy") - F.col("sy"))
    # The pyramid bound is loose; the sites found within it give the exact distance m from the
    # centre to its nearest site, and only sites within m + 2r are kept.
    found = (search.join(st, (F.col("qx") == F.col("stx")) & (F.col("qy") == F.col("sty")))
             .withColumn("d2c", d2c)
             .where(F.col("d2c") <= F.col("r2"))
             .groupBy("tile")
             .agg(F.min("d2c").alias("m2"),
                  F.collect_list(F.struct("d2c", F.col("sx").alias("x"), F.col("sy").alias("y"),
                                          F.col("sord").alias("ordinal"),
                                          F.col("spay").alias("payload"))).alias("found")))
    exact = F.sqrt("m2") + F.lit(lat.size * math.sqrt(2.0))
    exact = exact * F.lit(1 + 1e-9) + F.lit(1e-12)
    near = found.select("tile", F.filter("found", lambda c: c["d2c"] <= exact * exact).alias("found"))
    central = near.withColumn("central", F.array_min("found"))
    few = central.select("tile", F.filter("found", lambda c: ~_nearer_all_over(F.col("central"), c, lat.size)).alias("found"))
    last = few.select("tile", F.filter("found", lambda c: ~F.exists("found", lambda o: _nearer_all_over(o, c, lat.size))).alias("found"))
    inner = last.select("tile", F.transform("found", lambda c: F.struct(
        c["x"].alias("x"), c["y"].alias("y"), c["ordinal"].alias("ordinal"), c["payload"].alias("payload"))).alias("cands"))
    return inner.unionByName(outline_candidates(st, lat))


def _nearer_all_over(a: Column, b: Column, size: float) -> Column:
    """Whether every point of a tile is nearer to site ``a`` than to site ``b``.

    How much nearer changes linearly over the tile, so it is least at a corner. ``d2c`` is a site's
    squared distance from the centre. Differences that rounding could make don't count.
    """
    across = F.lit(size) * (F.abs(a["x"] - b["x"]) + F.abs(a["y"] - b["y"]))
    return a["d2c"] + across < b["d2c"] * F.lit(1 - 1e-6)


def outline_candidates(st: DataFrame, lat: TileLattice) -> DataFrame:
    """Candidate sites for points beyond each side of the tiles.

    Let ``t`` be a neighbour of site ``s`` and ``p`` a point, both seen from ``s`` within the same
    eighth of a turn. If ``|t - s| < sqrt(2) |p - s|``, then ``t`` is nearer to ``p``. So a site
    with a close neighbour in each of the four eighths towards a side is never nearest to a point
    beyond it. Points so remote that rounding makes all sites equally far get the lowest ordinal,
    whose site is always kept.
    """
    around = F.sequence(F.lit(-SHIELD_TILES), F.lit(SHIELD_TILES))
    other = st.select(F.col("sx").alias("ox"), F.col("sy").alias("oy"), F.col("stx").alias("otx"), F.col("sty").alias("oty"))
    probes = (st.withColumn("i", F.explode(around)).withColumn("j", F.explode(around))
              .withColumn("otx", F.col("stx") + F.col("i")).withColumn("oty", F.col("sty") + F.col("j")))
    dx, dy = F.col("ox") - F.col("sx"), F.col("oy") - F.col("sy")
    apart = dx * dx + dy * dy
    close = (apart > 0) & (apart < F.lit(1.99 * (lat.margin * lat.size) ** 2))
    eighths = {(east, north, flat): close & (dx >= 0 if east else dx <= 0) & (dy >= 0 if north else dy <= 0)
               & (F.abs(dx) >= F.abs(dy) if flat else F.abs(dx) <= F.abs(dy)) for east, north, flat in product((0, 1), repeat=3)}
    name = lambda eighth: "shield_" + "".join(map(str, eighth))
    seen = (probes.join(other, ["otx", "oty"]).groupBy("sord")
            .agg(F.first("sx").alias("x"), F.first("sy").alias("y"), F.first("spay").alias("payload"),
                 *[F.bool_or(cond).alias(name(eighth)) for eighth, cond in eighths.items()]))
    exposed = []
    for side, axis, value in ((WEST, 0, 0), (EAST, 0, 1), (SOUTH, 1, 0), (NORTH, 1, 1)):
        shielded = F.lit(True)
        for eighth in eighths:
            if eighth[axis] == value:
                shielded = shielded & F.col(name(eighth))
        exposed.append(F.when(~shielded | (F.col("sord") == lat.first_ordinal), F.lit(side).cast("long")))
    return (seen.withColumn("tile", F.explode(F.array_compact(F.array(*exposed)))).groupBy("tile")
            .agg(F.collect_list(F.struct("x", "y", F.col("sord").alias("ordinal"), "payload")).alias("cands")))


def nearest_from_candidates(cands: Column, x: Column, y: Column) -> Column:
    """``struct(dist2, ordinal, payload)`` of the nearest candidate; lowest ordinal on ties."""
    return F.array_min(F.transform(cands, lambda c: F.struct(
        ((c["x"] - x) * (c["x"] - x) + (c["y"] - y) * (c["y"] - y)).alias("dist2"),
        c["ordinal"].alias("ordinal"), c["payload"].alias("payload"))))


class NearestSiteIndex:
    """A reusable nearest-site index over a small site table.

    ``sites`` needs ``x``/``y`` coordinates, a unique ``ordinal`` and a ``payload`` column.
    Build once, then :meth:`locate` any number of event tables.
    """

    def __init__(self, sites: DataFrame, x: str = "lon", y: str = "lat",
                 sites_per_tile: float = 1.0, margin_fraction: float = 0.25):
        self.lattice = plan_lattice(sites, x, y, sites_per_tile, margin_fraction)
        cands = build_tile_candidates(sites, self.lattice, x, y).cache()
        self.release = cands.unpersist
        total = cands.agg(F.sum(F.size("cands"))).first()[0] or 0
        self.n_candidates = int(total)
        # Broadcast only a candidate table of checked size; otherwise let the join shuffle on
        # the tile key (adaptive execution splits hot tiles).
        self._fits = total <= MAX_BROADCAST_CANDIDATES
        self.candidates = F.broadcast(cands) if self._fits else cands
        self.labels = self._labels(cands)

    def _labels(self, cands: DataFrame) -> DataFrame:
        """Per tile its ``payload`` if all candidates have the same one, else its candidates.

        Tiles are made unique once more, as this tells Spark that a lookup whose result isn't used can
        be left out.
        """
        first = F.get("cands", F.lit(0))["payload"]
        mixed = F.exists("cands", lambda c: ~c["payload"].eqNullSafe(first))
        labels = (cands.select("tile", F.when(~mixed, first).alias("payload"), F.when(mixed, F.col("cands")).alias("cands"))
                  .dropDuplicates(["tile"]))
        return F.broadcast(labels) if self._fits else labels

    def _tiled(self, events: DataFrame, x: str, y: str, valid: Column | None) -> DataFrame:
        keyed = self.lattice.tile_key(F.col(x), F.col(y))
        return events.withColumn("tile", keyed if valid is None else F.when(valid, keyed))

    def locate(self, events: DataFrame, x: str, y: str, prefix: str,
               valid: Column | None = None) -> DataFrame:
        """Add ``{prefix}_nearest struct<dist2, ordinal, payload>`` to ``events``.

        Rows with a null coordinate, or where ``valid`` is false, get a null struct.
        """
        # Joining on the candidate table's own column names keeps its broadcast identical for
        # every lookup in a plan, so Spark ships it once and reuses it.
        joined = self._tiled(events, x, y, valid).join(self.candidates, "tile", "left")
        nearest = nearest_from_candidates(F.col("cands"), F.col(x), F.col(y))
        return compute_once(joined, **{f"{prefix}_nearest": nearest}).drop("tile", "cands")

    def label(self, events: DataFrame, x: str, y: str, out: str,
              valid: Column | None = None, seldom_read: bool = False) -> DataFrame:
        """Add ``out``, the payload of the nearest site, to ``events``; null as for :meth:`locate`.

        Distances are measured only in tiles where sites with different payloads can be nearest. A column
        that is ``seldom_read`` isn't worked out in plans that don't use it, but may be more than once in others.
        """
        labels = self.labels.withColumnsRenamed({"payload": "__payload", "cands": "__cands"})
        joined = self._tiled(events, x, y, valid).join(labels, "tile", "left")
        nearest = nearest_from_candidates(F.col("__cands"), F.col(x), F.col(y))["payload"]
        found = {out: F.when(F.col("__cands").isNull(), F.col("__payload")).otherwise(nearest)}
        return (joined.withColumns(found) if seldom_read else compute_once(joined, **found)).drop("tile", "__payload", "__cands")


def nearest_by_full_pairing(points: DataFrame, sites: DataFrame, x: str, y: str,
                            site_x: str = "lon", site_y: str = "lat") -> DataFrame:
    """Brute force: measure every position against every site and keep the least distance.

    The check of :class:`NearestSiteIndex`. One row per distinct position: ``x``, ``y`` and
    ``nearest struct<dist2, ordinal, payload>``. Positions and sites are dealt into blocks, and each
    block of positions meets each block of sites in a task; work is positions x sites.
    """
    spark = points.sparkSession
    site_blocks = math.ceil(max(1, sites.count()) / PAIRING_SITES)
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (points.select(F.col(x).alias("x"), F.col(y).alias("y")).distinct()
             .withColumn("block", deal(blocks, "x", "y")).withColumn("site_block", every(site_blocks)))
    known = (sites.select(F.col(site_x).alias("sx"), F.col(site_y).alias("sy"), "ordinal", "payload")
             .withColumn("site_block", deal(site_blocks, "ordinal")).withColumn("block", every(blocks)))
    types = dict(known.dtypes)
    schema = f"x double, y double, dist2 double, ordinal {types['ordinal']}, payload {types['payload']}"

    def measure(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        theirs = theirs.sort_by("ordinal")  # of equal distances, the first is taken
        px, py, sx, sy = (t[c].to_numpy() for t, c in ((mine, "x"), (mine, "y"), (theirs, "sx"), (theirs, "sy")))
        nearest, least = np.zeros(len(px) if len(sx) else 0, "i8"), np.zeros(len(px) if len(sx) else 0)
        step = max(1, PAIRING_CELLS // max(1, len(sx)))
        for at in range(0, len(nearest), step):
            dx, dy = sx - px[at:at + step, None], sy - py[at:at + step, None]
            dist2 = dx * dx + dy * dy
            best = dist2.argmin(axis=1)
            nearest[at:at + step], least[at:at + step] = best, dist2[np.arange(len(best)), best]
        found = theirs.select(["ordinal", "payload"]).take(pa.array(nearest))
        return pa.table({"x": px[:len(nearest)], "y": py[:len(nearest)], "dist2": least,
                         "ordinal": found["ordinal"], "payload": found["payload"]})

    key = ("block", "site_block")
    return (asked.groupBy(*key).cogroup(known.groupBy(*key)).applyInArrow(measure, schema)
            .groupBy("x", "y").agg(F.min(F.struct("dist2", "ordinal", "payload")).alias("nearest"))
            .select(F.col("x").alias(x), F.col("y").alias(y), "nearest"))
