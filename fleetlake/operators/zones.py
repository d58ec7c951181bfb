"""Restricted zones: first-match point lookup and zone-list checks.

A ping is in a zone when all four bounds are non-null and
``min_lat <= lat <= max_lat`` and ``min_long <= long <= max_long``; where
zones overlap the lowest ``zone_ord`` wins, and every ping keeps exactly one
row. The lookup is an equi-join on grid cells instead of a range join:

* each zone gets a level, the smallest power-of-two multiple of a base cell
  size that is at least its larger side, so it touches at most 2 x 2 cells of
  its level; zones with non-finite bounds go to one global cell;
* per (level, cell) the candidate zones are kept as an array sorted by
  ``zone_ord``;
* pings are left-joined on their cell at each level in use (a handful), the
  candidate arrays are concatenated, filtered by the exact containment test
  and the smallest ``zone_ord`` wins.

The candidate table is broadcast when its measured size is under a limit
and shuffled otherwise, so the same plan serves a few zones or millions. A
short list (at most 64 zones) can instead be compiled into one ordered
CASE WHEN with :func:`tag_zones_inline`, which needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import is_finite
from fleetlake.session import materialize

BASE_CELL_DEGREES = 0.05
GLOBAL_LEVEL = 99
MAX_LEVEL = 14          # 0.05 * 2**14 degrees covers the whole globe
BROADCAST_MAX_BYTES = 64 << 20

BOUNDS = ["min_lat", "max_lat", "min_long", "max_long"]


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zones that can contain a point: all bounds set, minimum <= maximum."""
    cond = F.lit(True)
    for b in BOUNDS:
        cond = cond & F.col(b).isNotNull()
    return zones.where(cond & (F.col("min_lat") <= F.col("max_lat"))
                       & (F.col("min_long") <= F.col("max_long")))


def _cell_size(level: Column | int) -> Column:
    return F.lit(BASE_CELL_DEGREES) * F.pow(F.lit(2.0), level)


def zone_cells(zones: DataFrame, base: float = BASE_CELL_DEGREES) -> DataFrame:
    """(level, lat_cell, long_cell, candidates) for every usable zone."""
    z = usable_zones(zones)
    finite = F.lit(True)
    for b in BOUNDS:
        finite = finite & is_finite(F.col(b))
    span = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_long") - F.col("min_long"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(span / F.lit(base))).cast("int"))
    level = F.when(~finite, F.lit(GLOBAL_LEVEL)).when(span <= F.lit(base), F.lit(0)) \
        .when(level > MAX_LEVEL, F.lit(GLOBAL_LEVEL)).otherwise(level)
    z = z.withColumn("level", level)
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    is_global = F.col("level") == GLOBAL_LEVEL
    lat_lo = F.when(is_global, 0).otherwise(F.floor(F.col("min_lat") / size))
    lat_hi = F.when(is_global, 0).otherwise(F.floor(F.col("max_lat") / size))
    lon_lo = F.when(is_global, 0).otherwise(F.floor(F.col("min_long") / size))
    lon_hi = F.when(is_global, 0).otherwise(F.floor(F.col("max_long") / size))
    zone = F.struct("zone_ord", "zone_name", *BOUNDS)
    cells = (z.select("level", zone.alias("zone"),
                      F.explode(F.sequence(lat_lo, lat_hi)).alias("lat_cell"), lon_lo.alias("lo"),
                      lon_hi.alias("hi"))
             .select("level", "zone", "lat_cell", F.explode(F.sequence("lo", "hi")).alias("long_cell")))
    return (cells.groupBy("level", "lat_cell", "long_cell")
            .agg(F.array_sort(F.collect_list("zone")).alias("candidates")))


def _point_cell(x: Column, level: int, base: float) -> Column:
    if level == GLOBAL_LEVEL:
        return F.when(x.isNotNull(), F.lit(0).cast("bigint"))
    return F.when(is_finite(x), F.floor(x / F.lit(base * 2.0 ** level)))


def tag_zones(points: DataFrame, zones: DataFrame, lat: str = "latitude", lon: str = "longitude",
              base: float = BASE_CELL_DEGREES, broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Add ``is_restricted_zone``, ``zone_ord`` and ``zone_name`` to every point.

    Works on batch and streaming points; ``zones`` must be a batch DataFrame. It is
    read once: the lookup uses a copy of its cells in the shared folder, so a
    stream keeps one state of the list for as long as it runs.
    """
    cells = materialize(zone_cells(zones, base), "zone-cells")
    # One small job reads the levels in use and the size of all candidates, which
    # decides between a broadcast and a shuffled join.
    meta = cells.agg(F.collect_set("level").alias("levels"), F.sum(F.length(F.to_json("candidates"))).alias("bytes")).first()
    levels = sorted(meta["levels"])
    small = (meta["bytes"] or 0) <= broadcast_max_bytes
    out = points
    cand_cols = []
    for i, level in enumerate(levels):
        c = cells.where(F.col("level") == level).select(
            F.col("lat_cell").alias(f"_zl{i}_lat"), F.col("long_cell").alias(f"_zl{i}_lon"),
            F.col("candidates").alias(f"_zc{i}"))
        if small:
            c = F.broadcast(c)
        out = out.withColumn(f"_zp{i}_lat", _point_cell(F.col(lat), level, base)) \
                 .withColumn(f"_zp{i}_lon", _point_cell(F.col(lon), level, base))
        out = out.join(c, (F.col(f"_zp{i}_lat") == F.col(f"_zl{i}_lat"))
                       & (F.col(f"_zp{i}_lon") == F.col(f"_zl{i}_lon")), "left")
        cand_cols.append(F.coalesce(F.col(f"_zc{i}"), F.array()))
    keep = [c for c in points.columns]
    if not cand_cols:
        return out.select(*keep, F.lit(False).alias("is_restricted_zone"),
                          F.lit(None).cast("int").alias("zone_ord"),
                          F.lit(None).cast("string").alias("zone_name"))
    candidates = cand_cols[0] if len(cand_cols) == 1 else F.concat(*cand_cols)
    la, lo = F.col(lat), F.col(lon)

    def contains(z: Column) -> Column:
        return (z["min_lat"] <= la) & (la <= z["max_lat"]) & (z["min_long"] <= lo) & (lo <= z["max_long"])

    # The flag is a short-circuiting exists(): filters on it (pushed down by
    # the optimizer) never build the match list; the winner is picked only
    # for rows that are kept.
    first = F.array_min(F.filter(candidates, contains))
    return (out.withColumn("_zone_hit", first)
            .select(*keep, F.exists(candidates, contains).alias("is_restricted_zone"),
                    F.col("_zone_hit.zone_ord").alias("zone_ord"),
                    F.col("_zone_hit.zone_name").alias("zone_name")))


def zone_overlaps(zones: DataFrame, base: float = BASE_CELL_DEGREES) -> DataFrame:
    """Pairs of usable zones (``zone_ord_a < zone_ord_b``) whose closed
    rectangles share a point, with the overlap rectangle.

    Candidate pairs come from shared grid cells (no cross join); a pair found
    in several cells is kept once.
    """
    cells = zone_cells(zones, base)
    member = cells.select("level", "lat_cell", "long_cell", F.explode("candidates").alias("z"))
    # Zones of different levels meet in the coarser level's cells: re-express
    # each zone's cells at every coarser level in use.
    levels = sorted(r[0] for r in cells.select("level").distinct().collect())
    expanded = []
    for lv in levels:
        src = member.where(F.col("level") <= lv)
        if lv == GLOBAL_LEVEL:
            expanded.append(src.select(F.lit(lv).alias("at"), F.lit(0).cast("bigint").alias("la"),
                                       F.lit(0).cast("bigint").alias("lo"), "z"))
            continue
        factor = F.pow(F.lit(2.0), F.lit(lv) - F.col("level"))
        expanded.append(src.where(F.col("level") != GLOBAL_LEVEL).select(
            F.lit(lv).alias("at"), F.floor(F.col("lat_cell") / factor).alias("la"),
            F.floor(F.col("long_cell") / factor).alias("lo"), "z"))
    allc = expanded[0]
    for e in expanded[1:]:
        allc = allc.unionByName(e)
    allc = allc.distinct()
    a = allc.select(F.col("at"), F.col("la"), F.col("lo"), F.col("z").alias("a"))
    b = allc.select(F.col("at").alias("at_b"), F.col("la").alias("la_b"), F.col("lo").alias("lo_b"),
                    F.col("z").alias("b"))
    pairs = a.join(b, (F.col("at") == F.col("at_b")) & (F.col("la") == F.col("la_b"))
                   & (F.col("lo") == F.col("lo_b")) & (F.col("a.zone_ord") < F.col("b.zone_ord")))
    pairs = pairs.where((F.col("a.min_lat") <= F.col("b.max_lat")) & (F.col("b.min_lat") <= F.col("a.max_lat"))
                        & (F.col("a.min_long") <= F.col("b.max_long"))
                        & (F.col("b.min_long") <= F.col("a.max_long")))
    return (pairs.select(
        F.col("a.zone_ord").alias("zone_ord_a"), F.col("b.zone_ord").alias("zone_ord_b"),
        F.col("a.zone_name").alias("zone_name_a"), F.col("b.zone_name").alias("zone_name_b"),
        F.greatest("a.min_lat", "b.min_lat").alias("min_lat"), F.least("a.max_lat", "b.max_lat").alias("max_lat"),
        F.greatest("a.min_long", "b.min_long").alias("min_long"),
        F.least("a.max_long", "b.max_long").alias("max_long"))
        .dropDuplicates(["zone_ord_a", "zone_ord_b"]))


def invalid_zones(zones: DataFrame) -> DataFrame:
    """One row per (zone, problem): null_bound, lat_inverted, long_inverted,
    no_name, duplicate_name (same name after trimming and case folding)."""
    folded = F.lower(F.upper(F.regexp_replace(F.col("zone_name"), r"^\s+|\s+$", "")))
    named = zones.withColumn("_fold", F.when(F.col("zone_name").isNotNull(), folded))
    dup_names = (named.where(F.col("_fold").isNotNull()).groupBy("_fold")
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fold"))
    flagged = named.join(dup_names.withColumn("_dup", F.lit(True)), "_fold", "left")
    null_bound = F.lit(False)
    for b in BOUNDS:
        null_bound = null_bound | F.col(b).isNull()
    problems = F.array(
        F.when(null_bound, F.lit("null_bound")),
        F.when(F.col("min_lat") > F.col("max_lat"), F.lit("lat_inverted")),
        F.when(F.col("min_long") > F.col("max_long"), F.lit("long_inverted")),
        F.when(F.col("zone_name").isNull() | (F.regexp_replace(F.col("zone_name"), r"\s", "") == ""),
               F.lit("no_name")),
        F.when(F.col("_dup"), F.lit("duplicate_name")))
    return (flagged.select("zone_ord", "zone_name", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .select("zone_ord", "problem", "zone_name"))


CASE_WHEN_MAX_ZONES = 64


def zone_check(lat: Column, lon: Column, zone_rows: list) -> Column:
    """``struct(is_restricted_zone, zone_ord, zone_name)`` as one ordered
    CASE WHEN over a short zone list (rows with zone_ord, zone_name and the
    four bounds). Lower ``zone_ord`` is tested first; a null or NaN
    coordinate matches nothing. The expression is code-generated with the
    rest of the projection, so no join is needed."""
    none = F.struct(F.lit(False).alias("is_restricted_zone"), F.lit(None).cast("int").alias("zone_ord"),
                    F.lit(None).cast("string").alias("zone_name"))
    expr = None
    for z in sorted(zone_rows, key=lambda r: r["zone_ord"]):
        if any(z[b] is None for b in BOUNDS) or z["min_lat"] > z["max_lat"] or z["min_long"] > z["max_long"]:
            continue
        inside = ((F.lit(z["min_lat"]) <= lat) & (lat <= F.lit(z["max_lat"]))
                  & (F.lit(z["min_long"]) <= lon) & (lon <= F.lit(z["max_long"])))
        hit = F.struct(F.lit(True).alias("is_restricted_zone"), F.lit(z["zone_ord"]).cast("int").alias("zone_ord"),
                       F.lit(z["zone_name"]).cast("string").alias("zone_name"))
        expr = F.when(inside, hit) if expr is None else expr.when(inside, hit)
    return none if expr is None else expr.otherwise(none)


def tag_zones_inline(points: DataFrame, zones: DataFrame, lat: str = "latitude", lon: str = "longitude",
                     max_zones: int = CASE_WHEN_MAX_ZONES) -> DataFrame:
    """The small-list form of :func:`tag_zones`: the zone list (checked to
    hold at most ``max_zones`` rows) is read once and compiled into the plan
    as a CASE WHEN; longer lists use the grid join."""
    rows = zones.limit(max_zones + 1).collect()
    if len(rows) > max_zones:
        return tag_zones(points, zones, lat, lon)
    check = zone_check(F.col(lat), F.col(lon), [r.asDict() for r in rows])
    return (points.withColumn("_zone_check", check)
            .select(*points.columns, "_zone_check.is_restricted_zone", "_zone_check.zone_ord",
                    "_zone_check.zone_name"))
