"""Exact k-nearest-neighbour joins and counts within a radius on a grid.

Catalyst cannot turn a distance predicate into an equi-join, so both sides get grid-cell keys:
every probe is joined to the cells that cover a disc of radius ``r`` around it. A probe is
*settled* once it has enough candidates **within** ``r`` (enough candidates somewhere in the
cells is not enough: a closer one could sit just outside them). Unsettled probes retry with a
larger radius and coarser cells until the radius covers every candidate, so the answer is exact.

Most probes never get that far. Tiles that hold about equally many points each, however dense they lie, first bring
every probe together with the candidates of its own tile, and a probe whose k-th nearest one there is nearer than the
tile's edge is settled. So it travels once, and only probes near an edge are sent to several cells.

Skew is handled before any join:

* probes are reduced to their distinct coordinates (many users share one home point), and
* candidates are reduced to the lowest ``k`` (or ``k + 1`` when a probe may find itself) ids
  per distinct coordinate; a point holding a third of all outlets then contributes at most
  ``k + 1`` rows. ``row_number() <= n`` plans as a WindowGroupLimit, which trims each partition
  before the shuffle.

Per round, the exploded probe cells are broadcast only when their row count is checked to be
small; otherwise both sides shuffle on the cell key. Lineage is cut between rounds. Results are
ranked by (distance, candidate id), kept as one row per coordinate and fanned back out to every probe there.

``count_within`` brings the probes that reach a grid cell together with the cell's points and compares them there as
matrices. Where columns must match, it joins on them, adds up cells that lie wholly within the radius and
compares single points only in the cells that its edge crosses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.constants import EARTH_RADIUS_KM
from shelfscope.functions.geo import haversine_km
from shelfscope.session import broadcast_if_small, cut_lineage

HAVERSINE = "haversine"
PLANAR = "planar"
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0
POLAR_MARGIN_DEG = 5.0
CELLS_PER_RADIUS = 2
#: Numbers in one block of a comparison between probes and points, so that memory stays bounded.
BLOCK = 2_000_000
#: Probes and candidates in one tile, about.
TILE_POINTS = 4_000


def _distance(metric: str, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance between (x, y) points; for great-circle distance x is latitude and y longitude."""
    if metric == HAVERSINE:
        return haversine_km(x1, y1, x2, y2)
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2))


def _cells(metric: str, r: float) -> tuple[float, int]:
    """Cell size for radius r, and for great-circle distance the number of longitude columns."""
    if metric == HAVERSINE:
        raw = max(math.degrees(r / EARTH_RADIUS_KM), 1e-6)
        ncols = max(1, math.ceil(360.0 / raw))
        return 360.0 / ncols, ncols
    return max(r, 1e-12), 0


def _candidate_keys(metric: str, d: float, ncols: int) -> tuple[Column, Column]:
    if metric == HAVERSINE:
        return (
            F.floor((F.col("cx") + 90.0) / d).cast("long"),
            F.pmod(F.floor((F.col("cy") + 180.0) / d).cast("long"), F.lit(ncols)),
        )
    return F.floor(F.col("cx") / d).cast("long"), F.floor(F.col("cy") / d).cast("long")


def _probe_cells(metric: str, r: float, d: float, ncols: int) -> tuple[Column, Column, Column]:
    """Cell keys, per axis, covering the disc of radius r around (px, py), and a polar flag.

    A probe whose disc comes within ``POLAR_MARGIN_DEG`` of a pole is *polar*: it is matched on
    the latitude row alone, since near a pole a disc spans all longitudes. Every other probe
    spans a short range of longitude columns, wrapped at 180 degrees.
    """
    px, py = F.col("px"), F.col("py")
    if metric != HAVERSINE:
        return (
            F.sequence(F.floor((px - r) / d).cast("long"), F.floor((px + r) / d).cast("long")),
            F.sequence(F.floor((py - r) / d).cast("long"), F.floor((py + r) / d).cast("long")),
            F.lit(False),
        )
    nrows = int(math.ceil(180.0 / d)) + 1
    ang = min(r / EARTH_RADIUS_KM, math.pi)
    r_deg = math.degrees(ang)
    lo_lat, hi_lat = px - r_deg, px + r_deg
    rows = F.sequence(
        F.greatest(F.floor((lo_lat + 90.0) / d), F.lit(0)).cast("long"),
        F.least(F.floor((hi_lat + 90.0) / d), F.lit(nrows)).cast("long"),
    )
    polar = (hi_lat >= 90.0 - POLAR_MARGIN_DEG) | (lo_lat <= -90.0 + POLAR_MARGIN_DEG)
    # Widest longitude offset of a spherical cap of angular radius ang centred at latitude px.
    dlon = F.degrees(F.asin(F.least(F.lit(math.sin(ang)) / F.cos(F.radians(px)), F.lit(1.0))))
    first = F.floor((py - dlon + 180.0) / d).cast("long")
    last = F.floor((py + dlon + 180.0) / d).cast("long")
    cols = F.when(polar, F.array().cast("array<bigint>")).otherwise(
        F.array_distinct(F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(ncols))))
    )
    return rows, cols, polar


def _gap_to_box(metric: str, box) -> Column:
    """Distance from (px, py) to the nearest point of the candidates' bounding box (0 inside it)."""
    cx = F.least(F.greatest(F.col("px"), F.lit(box["x0"])), F.lit(box["x1"]))
    cy = F.least(F.greatest(F.col("py"), F.lit(box["y0"])), F.lit(box["y1"]))
    if metric == HAVERSINE:
        # Clamping is a close under-estimate on the sphere; shrink it so it stays a lower bound.
        return haversine_km(F.col("px"), F.col("py"), cx, cy) * 0.5
    return F.sqrt(F.pow(F.col("px") - cx, 2) + F.pow(F.col("py") - cy, 2))


def _meet(probes: DataFrame, cells: DataFrame, metric: str, r: float, d: float, ncols: int, match: Sequence[str],
          max_broadcast_rows: int) -> DataFrame:
    """Join each probe with the rows of ``cells`` (keyed by ``kx``, ``ky``) that its disc of radius r may reach."""
    rows, cols, polar = _probe_cells(metric, r, d, ncols)
    base = probes.select("px", "py", *match, polar.alias("_polar"), F.explode(rows).alias("kx"), cols.alias("_cols"))
    flat = base.where(~F.col("_polar")).select("px", "py", *match, "kx", F.explode("_cols").alias("ky"))
    met = broadcast_if_small(flat, max_broadcast_rows).join(cells, ["kx", "ky", *match])
    if metric != HAVERSINE:
        return met
    polar_rows = base.where(F.col("_polar")).select("px", "py", *match, "kx")
    return met.unionByName(broadcast_if_small(polar_rows, max_broadcast_rows).join(cells, ["kx", *match]))


def _on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


@dataclass(frozen=True)
class Tiles:
    """Rectangles with about equally many points: slices by x (``x`` has their inner bounds), each cut by y (a row of ``y``)."""

    x: np.ndarray
    y: np.ndarray

    def column(self, x: str, y: Column | str) -> Column:
        @F.arrow_udf("long")
        def tile(x: pa.Array, y: pa.Array) -> pa.Array:
            of = np.searchsorted(self.x, x.to_numpy(zero_copy_only=False), side="right")
            return pa.array(of * (self.y.shape[1] + 1) + (self.y[of] <= y.to_numpy(zero_copy_only=False)[:, None]).sum(axis=1))

        return tile(x, y)

    def room(self, tile: int, metric: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How far each point of a tile is from the nearest place outside it, at least."""
        if not self.x.size:
            return np.full(len(x), np.inf)
        i, j = divmod(tile, self.y.shape[1] + 1)
        end = 180.0 if metric == HAVERSINE else np.inf  # beyond 180 degrees the map goes on at the other end
        (x0, x1), (y0, y1) = np.array([-np.inf, *self.x, np.inf])[i : i + 2], np.array([-end, *self.y[i], end])[j : j + 2]
        across, along = np.minimum(x - x0, x1 - x), np.stack([y - y0, y1 - y])
        if metric == HAVERSINE:
            along = EARTH_RADIUS_KM * np.arcsin(np.clip(np.cos(np.radians(x)) * np.sin(np.radians(along)), -1, 1))
            across = across * KM_PER_DEGREE
        return np.minimum(across, along.min(axis=0))


def _tiles(points: DataFrame, n: int) -> Tiles:
    """Tiles for ``n`` points with ``x`` and ``y``."""
    slices = math.ceil(math.sqrt(n / TILE_POINTS))
    if slices < 2:
        return Tiles(np.empty(0), np.empty((1, 0)))
    cuts = [i / slices for i in range(1, slices)]
    x = np.array(points.agg(F.percentile_approx("x", cuts)).first()[0])
    slice_of = Tiles(x, np.empty((slices, 0))).column("x", "y")
    found = points.groupBy(slice_of.alias("slice")).agg(F.percentile_approx("y", cuts).alias("y")).collect()
    y = np.full((slices, slices - 1), np.inf)
    for row in found:
        y[row["slice"]] = row["y"]
    return Tiles(x, y)


def _nearest_in_tile(tiles: Tiles, metric: str, need: int, within: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """For the probes and candidates of one tile: the ``need`` nearest ones of each probe and any that tie, if none outside can be nearer."""
    to_km = lambda chord: 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
    to_chord = lambda km: 2 * np.sin(np.minimum(km / EARTH_RADIUS_KM, math.pi) / 2)

    def find(key: tuple, probes: pa.Table, points: pa.Table) -> pa.Table:
        px, py = (probes.column(c).to_numpy() for c in ("px", "py"))
        cx, cy = (points.column(c).to_numpy() for c in ("cx", "cy"))
        asked, there = (_on_sphere(px, py), _on_sphere(cx, cy)) if metric == HAVERSINE else ((px, py), (cx, cy))
        room, settled, sizes, places = tiles.room(key[0].as_py(), metric, px, py), np.zeros(len(px), dtype=bool), np.zeros(len(px), dtype=np.int32), []
        step = max(1, BLOCK // max(len(cx), 1))
        for i in range(0, len(px), step):
            away = sum((a[i : i + step, None] - b) ** 2 for a, b in zip(asked, there))
            far = np.sqrt(np.partition(away, need - 1, axis=1)[:, need - 1]) if len(cx) >= need else np.full(len(away), np.inf)
            reach = np.minimum(to_km(far) if metric == HAVERSINE else far, within)
            done = room[i : i + step] > reach * (1 + 1e-9)
            most = (to_chord(reach) if metric == HAVERSINE else reach) * (1 + 1e-9) + 1e-12
            row, place = np.nonzero((away <= most[:, None] ** 2) & done[:, None])
            settled[i : i + step], sizes[i : i + step] = done, np.bincount(row, minlength=len(away))
            places.append(place)
        near = points.select(["cid", "cx", "cy"]).take(np.concatenate([np.empty(0, dtype=np.int64), *places])).combine_chunks()
        fields = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in near.columns]
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, names=["cid", "cx", "cy"]))
        return pa.table({"px": px, "py": py, "settled": settled, "near": lists})

    return find


def _counts_in_cell(radius_km: float, per: Sequence[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For the probes and points of one cell: how many candidates with each value of ``per`` lie in reach of each probe."""
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)

    def count(probes: pa.Table, points: pa.Table) -> pa.Table:
        if not len(probes) or not len(points):
            return pa.table([*probes.select(["px", "py"]).slice(0, 0).columns, *points.select(list(per)).slice(0, 0).columns, pa.array([], pa.int64())], names=["px", "py", *per, "n"])
        value = np.zeros(len(points), dtype=np.int64)
        for column in per:
            codes = points.column(column).combine_chunks().dictionary_encode(null_encoding="encode")
            value = np.unique(value * len(codes.dictionary) + codes.indices.to_numpy(), return_inverse=True)[1]
        _, first, value = np.unique(value, return_index=True, return_inverse=True)
        place, at = np.unique(np.stack([points.column(c).to_numpy() for c in ("cx", "cy")]), axis=1, return_inverse=True)
        asked, there, n = _on_sphere(*[probes.column(c).to_numpy() for c in ("px", "py")]), _on_sphere(*place), points.column("n").to_numpy()
        step = wide = max(1, BLOCK // place.shape[1])
        parts = []
        for v in range(0, len(first), wide):
            mine = (value >= v) & (value < v + wide)
            held = np.zeros((place.shape[1], min(wide, len(first) - v)))
            np.add.at(held, (at.ravel()[mine], value[mine] - v), n[mine])
            for i in range(0, len(probes), step):
                away = sum((a[i : i + step, None] - b) ** 2 for a, b in zip(asked, there))
                found = (away <= chord**2).astype(np.float64) @ held
                row, column = np.nonzero(found)
                kinds = points.select(list(per)).take(first[v + column])
                near = probes.select(["px", "py"]).take(i + row)
                parts.append(pa.table([*near.columns, *kinds.columns, pa.array(found[row, column].astype(np.int64))], names=["px", "py", *per, "n"]))
        return pa.concat_tables(parts)

    return count


def count_within(
    probes: DataFrame, candidates: DataFrame, radius_km: float, *, match: Sequence[str] = (), per: Sequence[str] = (),
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """How many candidates lie at most ``radius_km`` from each distinct probe point, on the great circle.

    ``probes`` hold ``px`` and ``py`` (latitude, longitude), ``candidates`` hold ``cx`` and ``cy``. Columns in
    ``match`` exist on both sides and must be equal; columns in ``per`` split the count by a property of the
    candidates. The result has ``px``, ``py``, both sets of columns and ``n``, and no row for a count of 0.
    Candidates at one point are added up first, so a crowded point costs one comparison.
    """
    keys = [*match, *per]
    d, ncols = _cells(HAVERSINE, radius_km / (CELLS_PER_RADIUS if match else 1))
    kx, ky = _candidate_keys(HAVERSINE, d, ncols)
    points = (
        candidates.where(F.col("cx").isNotNull() & F.col("cy").isNotNull())
        .groupBy("cx", "cy", *keys).agg(F.count(F.lit(1)).alias("n")).withColumns({"kx": kx, "ky": ky})
    )
    asked = probes.where(F.col("px").isNotNull() & F.col("py").isNotNull()).select("px", "py", *match).distinct()
    reached = radius_km * 1.000001
    if not match:
        known = points.select("kx", "ky").distinct()
        flat = _meet(asked, known, HAVERSINE, reached, d, ncols, match, max_broadcast_rows)
        kinds = "".join(f", `{c}` {points.schema[c].dataType.simpleString()}" for c in per)
        counted = flat.groupBy("kx", "ky").cogroup(points.groupBy("kx", "ky")).applyInArrow(
            _counts_in_cell(radius_km, per), f"px double, py double{kinds}, n long"
        )
        return counted.groupBy("px", "py", *keys).agg(F.sum("n").alias("n"))
    cells = points.groupBy("kx", "ky", *keys).agg(F.sum("n").alias("n"))
    centre = (F.least((F.col("kx") + 0.5) * d - 90.0, F.lit(90.0)), (F.col("ky") + 0.5) * d - 180.0)
    reach = 0.75 * d * KM_PER_DEGREE  # a little over half a cell's diagonal
    met = _meet(asked, cells, HAVERSINE, reached, d, ncols, match, max_broadcast_rows).withColumn(
        "_away", haversine_km(F.col("px"), F.col("py"), *centre)
    )
    whole = met.where(F.col("_away") <= radius_km - reach).select("px", "py", *keys, "n")
    edge = met.where((F.col("_away") > radius_km - reach) & (F.col("_away") <= radius_km + reach)).drop("n", "_away")
    single = edge.join(broadcast_if_small(points, max_broadcast_rows), ["kx", "ky", *keys]).where(
        haversine_km(F.col("px"), F.col("py"), F.col("cx"), F.col("cy")) <= radius_km
    )
    return whole.unionByName(single.select("px", "py", *keys, "n")).groupBy("px", "py", *keys).agg(F.sum("n").alias("n"))


def knn(
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: str = HAVERSINE,
    probe_cols: tuple[str, str, str] = ("pid", "px", "py"),
    candidate_cols: tuple[str, str, str] = ("cid", "cx", "cy"),
    exclude_self: bool = False,
    match: Sequence[str] = (),
    within: float = math.inf,
    growth: float = 8.0,
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """The k nearest candidates of every probe: (pid, rank, cid, distance).

    Ranks run from 1 by distance, ties by candidate id. Rows with a null coordinate on either
    side take no part. With ``exclude_self`` a candidate whose id equals the probe id is skipped
    (for self-joins). Columns in ``match`` exist on both sides and must be equal. A probe gets fewer than
    k rows only when fewer candidates exist at a distance of at most ``within``.
    """
    pid, pxn, pyn = probe_cols
    cid, cxn, cyn = candidate_cols
    keep = k + 1 if exclude_self else k
    probes = probes.select(F.col(pid).alias("pid"), F.col(pxn).alias("px"), F.col(pyn).alias("py"), *match).where(
        F.col("px").isNotNull() & F.col("py").isNotNull()
    )
    cands = candidates.select(F.col(cid).alias("cid"), F.col(cxn).alias("cx"), F.col(cyn).alias("cy"), *match).where(
        F.col("cx").isNotNull() & F.col("cy").isNotNull()
    )
    same_point = Window.partitionBy("cx", "cy", *match).orderBy("cid")
    cands = materialize(cands.withColumn("_n", F.row_number().over(same_point)).where(F.col("_n") <= keep).drop("_n"))
    points = materialize(probes.select("px", "py", *match).distinct())

    stats = cands.agg(
        F.count(F.lit(1)).alias("n"), F.min("cx").alias("x0"), F.max("cx").alias("x1"), F.min("cy").alias("y0"),
        F.max("cy").alias("y1"),
        F.percentile_approx("cx", [0.01, 0.99], 1000).alias("qx"), F.percentile_approx("cy", [0.01, 0.99], 1000).alias("qy"),
    ).first()
    pstats = points.agg(F.count(F.lit(1)).alias("n"), F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1")).first()
    empty = probes.sparkSession.createDataFrame([], "pid long, rank int, cid long, distance double")
    if not stats["n"] or pstats["x0"] is None:
        return empty.select(F.col("pid").cast(probes.schema["pid"].dataType), "rank",
                            F.col("cid").cast(cands.schema["cid"].dataType), "distance")
    need = min(keep, stats["n"])

    # Radius covering everything, and a first radius from the candidate density of the central
    # 98% box (far-off points would otherwise inflate the box and the first radius with it).
    q = stats
    if metric == HAVERSINE:
        r_all = math.pi * EARTH_RADIUS_KM
        lat_mid = math.radians((q["qx"][0] + q["qx"][1]) / 2)
        h = max(q["qx"][1] - q["qx"][0], 1e-5) * KM_PER_DEGREE
        w = max(q["qy"][1] - q["qy"][0], 1e-5) * KM_PER_DEGREE * max(math.cos(lat_mid), 1e-3)
        floor_r = 1e-4
    else:
        x0, x1 = min(stats["x0"], pstats["x0"]), max(stats["x1"], pstats["x1"])
        y0, y1 = min(stats["y0"], pstats["y0"]), max(stats["y1"], pstats["y1"])
        r_all = math.hypot(x1 - x0, y1 - y0) * 1.000001 + 1e-9
        h = max(q["qx"][1] - q["qx"][0], r_all * 1e-6)
        w = max(q["qy"][1] - q["qy"][0], r_all * 1e-6)
        floor_r = r_all * 1e-9
    r_all = min(r_all, within * 1.000001)
    r = min(max(1.5 * math.sqrt(need * h * w / (math.pi * 0.98 * stats["n"])), floor_r), r_all)

    settled_parts: list[DataFrame] = []
    pending = points
    if not match:
        turned = lambda y: F.when(F.abs(y) > 180, F.pmod(F.col(y) + 180, F.lit(360.0)) - 180).otherwise(F.col(y)) if metric == HAVERSINE else F.col(y)
        both = points.select(F.col("px").alias("x"), turned("py").alias("y")).unionByName(cands.select(F.col("cx").alias("x"), turned("cy").alias("y")))
        tiles = _tiles(both, pstats["n"] + stats["n"])
        found = f"px double, py double, settled boolean, near array<struct<cid: {cands.schema['cid'].dataType.simpleString()}, cx: double, cy: double>>"
        met = points.groupBy(tiles.column("px", turned("py")).alias("tile")).cogroup(cands.groupBy(tiles.column("cx", turned("cy")).alias("tile")))
        away = lambda c: _distance(metric, F.col("px"), F.col("py"), c["cx"], c["cy"])
        ranked = F.sort_array(F.transform("near", lambda c: F.struct(away(c).alias("distance"), c["cid"].alias("cid"))))
        if within < math.inf:
            ranked = F.filter(ranked, lambda c: c["distance"] <= within)
        searched = materialize(met.applyInArrow(_nearest_in_tile(tiles, metric, need, within), found).withColumn("near", F.slice(ranked, 1, need)))
        settled_parts.append(searched.where("settled").select("px", "py", "near"))
        pending = searched.where("NOT settled").select("px", "py")
    searching = not settled_parts or not pending.isEmpty()
    while searching:
        last = r >= r_all
        d, ncols = _cells(metric, r)
        kx, ky = _candidate_keys(metric, d, ncols)
        pairs = _meet(pending, cands.withColumns({"kx": kx, "ky": ky}), metric, r, d, ncols, match, max_broadcast_rows)
        pairs = pairs.select(
            "px", "py", *match, "cid", _distance(metric, F.col("px"), F.col("py"), F.col("cx"), F.col("cy")).alias("distance")
        )
        if not last or within < math.inf:
            pairs = pairs.where(F.col("distance") <= min(r, within))
        order = Window.partitionBy("px", "py", *match).orderBy("distance", "cid")
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= need)
        found = materialize(ranked.groupBy("px", "py", *match).agg(F.sort_array(F.collect_list(F.struct("distance", "cid"))).alias("near")))
        done = found if last else found.where(F.size("near") >= need)
        settled_parts.append(done)
        if last:
            break
        # The next round reads the pending set several times, and it is much smaller than what it is made from.
        pending = materialize(pending.join(done, ["px", "py", *match], "left_anti"))
        gap = pending.agg(F.min(_gap_to_box(metric, stats)).alias("g")).first()["g"]
        if gap is None:
            break
        # No candidate lies nearer than the gap to the candidates' box, so skip straight to it.
        r = min(max(r * growth, gap * 1.000001), r_all)

    near = reduce(DataFrame.unionByName, settled_parts)
    fanned = probes.join(broadcast_if_small(near, max_broadcast_rows // keep), ["px", "py", *match])
    others = F.filter("near", lambda c: c["cid"] != F.col("pid")) if exclude_self else F.col("near")
    ranks = fanned.select("pid", F.posexplode(F.slice(others, 1, k)).alias("place", "found"))
    return ranks.select("pid", (F.col("place") + 1).cast("int").alias("rank"), "found.cid", "found.distance")

