"""Spatial column expressions: British National Grid projection, buffers, WKT.

Everything here is a built-in Spark expression evaluated on the executors;
nothing is computed in Python.

The projection follows the Ordnance Survey's published guide to coordinate
systems in Great Britain: WGS84 degrees to Cartesian coordinates, a
seven-parameter Helmert shift to OSGB36, Bowring's closed-form conversion
back to latitude and longitude on the Airy 1830 ellipsoid, and the Transverse
Mercator projection of the National Grid. It agrees with a grid-based datum
transformation to within a few metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid semi-major and semi-minor axes, metres.
WGS84_A, WGS84_B = 6378137.000, 6356752.3142
# Airy 1830 ellipsoid semi-major and semi-minor axes, metres.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
# Helmert transformation WGS84 -> OSGB36: translation (m), scale (ppm), rotation (arc-seconds).
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_S_PPM = 20.4894
HELMERT_R_SEC = (-0.1502, -0.2470, -0.8421)
# National Grid Transverse Mercator: central scale, true origin (degrees), false origin (m).
GRID_F0 = 0.9996012717
GRID_LAT0, GRID_LON0 = 49.0, -2.0
GRID_E0, GRID_N0 = 400000.0, -100000.0

# Radius of the sphere for great-circle distances.
EARTH_RADIUS_M = 6_371_000.0

BUFFER_RADIUS_M = 200.0
# Segments per quarter circle of a buffer polygon; 5 gives a regular 20-gon.
BUFFER_QUAD_SEGS = 5
# Slack that lets points on a buffer edge count as inside despite rounding.
EDGE_SLACK_M = 1e-9

def _stage(chain: Column, fields: list[str], step) -> tuple[Column, list[str]]:
    """Bind one stage of named values; earlier values are carried along.

    Each stage is a ``transform`` over a one-element array, so its inputs are
    a lambda variable: a value used several times is computed once, and the
    whole chain stays a linear expression however the optimizer moves it.
    """
    added = list(step(F.col("probe")).keys())
    kept = [f for f in fields if f not in added]

    def bind(p: Column) -> Column:
        values = step(p)
        return F.struct(*[p[f].alias(f) for f in kept], *[values[k].alias(k) for k in added])

    return F.transform(chain, bind), kept + added


def bng_point(lon: Column, lat: Column) -> Column:
    """National Grid ``struct(x, y)`` in metres of WGS84 degrees at height 0; NULL degrees give NULL fields."""
    e2w = 1 - (WGS84_B ** 2) / (WGS84_A ** 2)
    e2a = 1 - (AIRY_B ** 2) / (AIRY_A ** 2)
    ep2a = (AIRY_A ** 2 - AIRY_B ** 2) / (AIRY_B ** 2)
    tx, ty, tz = HELMERT_T
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_SEC)
    a, b = AIRY_A, AIRY_B
    n = (a - b) / (a + b)
    phi0, lam0 = math.radians(GRID_LAT0), math.radians(GRID_LON0)

    chain = F.array(F.struct(lon.alias("lon"), lat.alias("lat")))
    fields = ["lon", "lat"]
    # 1. Degrees to Cartesian on WGS84.
    chain, fields = _stage(chain, fields, lambda p: {"phi": F.radians(p["lat"]), "lam": F.radians(p["lon"])})
    chain, fields = _stage(chain, fields, lambda p: {
        "nu": F.lit(WGS84_A) / F.sqrt(1 - e2w * F.pow(F.sin(p["phi"]), 2))})
    chain, fields = _stage(chain, fields, lambda p: {
        "cx": p["nu"] * F.cos(p["phi"]) * F.cos(p["lam"]),
        "cy": p["nu"] * F.cos(p["phi"]) * F.sin(p["lam"]),
        "cz": (1 - e2w) * p["nu"] * F.sin(p["phi"])})
    # 2. Helmert shift to OSGB36 (position-vector rotation convention).
    chain, fields = _stage(chain, fields, lambda p: {
        "hx": tx + (1 + s) * p["cx"] - rz * p["cy"] + ry * p["cz"],
        "hy": ty + rz * p["cx"] + (1 + s) * p["cy"] - rx * p["cz"],
        "hz": tz - ry * p["cx"] + rx * p["cy"] + (1 + s) * p["cz"]})
    # 3. Cartesian to latitude and longitude on Airy 1830 (Bowring).
    chain, fields = _stage(chain, fields, lambda p: {"p": F.sqrt(p["hx"] * p["hx"] + p["hy"] * p["hy"])})
    chain, fields = _stage(chain, fields, lambda p: {"th": F.atan2(p["hz"] * AIRY_A, p["p"] * AIRY_B)})
    chain, fields = _stage(chain, fields, lambda p: {
        "phi2": F.atan2(p["hz"] + ep2a * AIRY_B * F.pow(F.sin(p["th"]), 3),
                        p["p"] - e2a * AIRY_A * F.pow(F.cos(p["th"]), 3)),
        "lam2": F.atan2(p["hy"], p["hx"])})
    # 4. Transverse Mercator on Airy 1830.
    chain, fields = _stage(chain, fields, lambda p: {
        "sp": F.sin(p["phi2"]), "cp": F.cos(p["phi2"]), "tp": F.tan(p["phi2"]),
        "dl": p["lam2"] - lam0, "dp": p["phi2"] - phi0, "sp0": p["phi2"] + phi0})
    chain, fields = _stage(chain, fields, lambda p: {
        "nuA": a * GRID_F0 / F.sqrt(1 - e2a * p["sp"] * p["sp"]),
        "rho": a * GRID_F0 * (1 - e2a) / F.pow(1 - e2a * p["sp"] * p["sp"], 1.5),
        "m": b * GRID_F0 * (
            (1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * p["dp"]
            - (3 * n + 3 * n ** 2 + 21.0 / 8 * n ** 3) * F.sin(p["dp"]) * F.cos(p["sp0"])
            + (15.0 / 8 * n ** 2 + 15.0 / 8 * n ** 3) * F.sin(2 * p["dp"]) * F.cos(2 * p["sp0"])
            - 35.0 / 24 * n ** 3 * F.sin(3 * p["dp"]) * F.cos(3 * p["sp0"]))})
    chain, fields = _stage(chain, fields, lambda p: {"eta2": p["nuA"] / p["rho"] - 1, "t2": p["tp"] * p["tp"]})

    def terms(p: Column) -> dict:
        nu, sp, cp, t2, eta2 = p["nuA"], p["sp"], p["cp"], p["t2"], p["eta2"]
        return {
            "I": p["m"] + GRID_N0,
            "II": nu / 2 * sp * cp,
            "III": nu / 24 * sp * F.pow(cp, 3) * (5 - t2 + 9 * eta2),
            "IIIA": nu / 720 * sp * F.pow(cp, 5) * (61 - 58 * t2 + t2 * t2),
            "IV": nu * cp,
            "V": nu / 6 * F.pow(cp, 3) * (nu / p["rho"] - t2),
            "VI": nu / 120 * F.pow(cp, 5) * (5 - 18 * t2 + t2 * t2 + 14 * eta2 - 58 * t2 * eta2),
        }

    chain, fields = _stage(chain, fields, terms)
    point = F.transform(chain, lambda p: F.struct(
        (GRID_E0 + p["IV"] * p["dl"] + p["V"] * F.pow(p["dl"], 3) + p["VI"] * F.pow(p["dl"], 5)).alias("x"),
        (p["I"] + p["II"] * F.pow(p["dl"], 2) + p["III"] * F.pow(p["dl"], 4)
         + p["IIIA"] * F.pow(p["dl"], 6)).alias("y")))
    return point[0]


def with_bng(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
             x: str = "x", y: str = "y") -> DataFrame:
    """Add National Grid easting ``x`` and northing ``y`` (metres) of WGS84 degrees.

    Height is taken as 0. NULL degrees give NULL metres. See :func:`bng_point`
    for why the formula is a chain of bound stages.
    """
    tmp = "__bng_point"
    return (df.withColumn(tmp, bng_point(F.col(lon), F.col(lat)))
            .withColumns({x: F.col(tmp)["x"], y: F.col(tmp)["y"]}).drop(tmp))


def make_point(lon: Column, lat: Column) -> Column:
    """A WGS84 point as a struct, longitude first: ``struct(x=lon, y=lat)``."""
    return F.struct(lon.alias("x"), lat.alias("y"))


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance between projected points, metres."""
    return F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2))


def in_regular_polygon(dx: Column, dy: Column, radius: float = BUFFER_RADIUS_M,
                       quad_segs: int | None = BUFFER_QUAD_SEGS, slack: float = EDGE_SLACK_M) -> Column:
    """True when offset (dx, dy) lies in the buffer polygon around the origin, edge included.

    The buffer is the regular polygon with ``4 * quad_segs`` vertices on the
    circle of ``radius``, the first at angle 0. A point is inside when its
    projection onto the direction of its sector's edge midpoint is at most
    the polygon's apothem. ``quad_segs=None`` tests the true circle.
    """
    d = F.sqrt(dx * dx + dy * dy)
    if quad_segs is None:
        return d <= radius + slack
    sides = 4 * quad_segs
    sector = 2 * math.pi / sides
    t = F.atan2(dy, dx)
    return d * F.cos(F.pmod(t, F.lit(sector)) - sector / 2) <= radius * math.cos(math.pi / sides) + slack


def buffer_ring(x: Column, y: Column, radius: float = BUFFER_RADIUS_M, quad_segs: int = BUFFER_QUAD_SEGS) -> Column:
    """Closed counter-clockwise ring of the buffer polygon: ``4*quad_segs + 1`` points."""
    sides = 4 * quad_segs
    step = 2 * math.pi / sides
    return F.transform(
        F.sequence(F.lit(0), F.lit(sides)),
        lambda k: F.struct(
            (x + radius * F.cos(F.pmod(k, F.lit(sides)) * step)).alias("x"),
            (y + radius * F.sin(F.pmod(k, F.lit(sides)) * step)).alias("y"),
        ),
    )


def wkt_point(x: Column, y: Column) -> Column:
    """Projected point as WKT text with three decimals, NULL when x or y is NULL."""
    return F.when(x.isNotNull() & y.isNotNull(), F.format_string("POINT (%.3f %.3f)", x, y))


def on_sphere(lon: Column, lat: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """A point of the sphere as a struct of x, y and z in metres, for distances and grids that need no map projection."""
    level = F.cos(F.radians(lat)) * radius
    return F.struct((level * F.cos(F.radians(lon))).alias("x"), (level * F.sin(F.radians(lon))).alias("y"),
                    (F.sin(F.radians(lat)) * radius).alias("z"))


def great_circle(a: Column, b: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Metres along the sphere between two ``on_sphere`` points."""
    chord = F.sqrt(sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in ("x", "y", "z")), F.lit(0.0)))
    return 2 * radius * F.asin(F.least(chord / (2 * radius), F.lit(1.0)))
