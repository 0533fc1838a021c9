"""The National Grid projection as DuckDB SQL, for checking jobs against SQL.

Mirrors :func:`dockflow.functions.geo.with_bng` stage by stage, using the same
constants, so the two engines agree to floating-point rounding.
"""

from __future__ import annotations

import math

from dockflow.functions.geo import (
    AIRY_A, AIRY_B, GRID_E0, GRID_F0, GRID_LAT0, GRID_LON0, GRID_N0, HELMERT_R_SEC, HELMERT_S_PPM,
    HELMERT_T, WGS84_A, WGS84_B,
)

def double_literal(value: float) -> str:
    """A float constant as a DuckDB DOUBLE literal (plain decimals would parse as DECIMAL)."""
    return f"CAST({float(value)!r} AS DOUBLE)"


_STAGE_COLUMNS = [
    "g_phi", "g_lam", "g_nu", "g_cx", "g_cy", "g_cz", "g_hx", "g_hy", "g_hz", "g_p", "g_th", "g_phi2",
    "g_lam2", "g_sp", "g_cp", "g_tp", "g_dl", "g_dp", "g_sp0", "g_nua", "g_rho", "g_m", "g_eta2", "g_t2",
    "g_i", "g_ii", "g_iii", "g_iiia", "g_iv", "g_v", "g_vi",
]


def bng_sql(source: str, lon: str = "longitude", lat: str = "latitude", x: str = "x", y: str = "y") -> str:
    """SELECT text adding National Grid ``x``, ``y`` to the rows of ``source`` (a query or table)."""
    e2w = 1 - (WGS84_B ** 2) / (WGS84_A ** 2)
    e2a = 1 - (AIRY_B ** 2) / (AIRY_A ** 2)
    ep2a = (AIRY_A ** 2 - AIRY_B ** 2) / (AIRY_B ** 2)
    tx, ty, tz = HELMERT_T
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_SEC)
    a, b = AIRY_A, AIRY_B
    n = (a - b) / (a + b)
    phi0, lam0 = math.radians(GRID_LAT0), math.radians(GRID_LON0)
    stages = [
        f"radians({lat}) AS g_phi, radians({lon}) AS g_lam",
        f"{double_literal(WGS84_A)} / sqrt(1 - {double_literal(e2w)} * pow(sin(g_phi), 2)) AS g_nu",
        f"g_nu * cos(g_phi) * cos(g_lam) AS g_cx, g_nu * cos(g_phi) * sin(g_lam) AS g_cy, "
        f"(1 - {double_literal(e2w)}) * g_nu * sin(g_phi) AS g_cz",
        f"{double_literal(tx)} + (1 + {double_literal(s)}) * g_cx - ({double_literal(rz)}) * g_cy + ({double_literal(ry)}) * g_cz AS g_hx, "
        f"{double_literal(ty)} + ({double_literal(rz)}) * g_cx + (1 + {double_literal(s)}) * g_cy - ({double_literal(rx)}) * g_cz AS g_hy, "
        f"{double_literal(tz)} - ({double_literal(ry)}) * g_cx + ({double_literal(rx)}) * g_cy + (1 + {double_literal(s)}) * g_cz AS g_hz",
        "sqrt(g_hx * g_hx + g_hy * g_hy) AS g_p",
        f"atan2(g_hz * {double_literal(a)}, g_p * {double_literal(b)}) AS g_th",
        f"atan2(g_hz + {double_literal(ep2a)} * {double_literal(b)} * pow(sin(g_th), 3), g_p - {double_literal(e2a)} * {double_literal(a)} * pow(cos(g_th), 3)) AS g_phi2, "
        "atan2(g_hy, g_hx) AS g_lam2",
        f"sin(g_phi2) AS g_sp, cos(g_phi2) AS g_cp, tan(g_phi2) AS g_tp, g_lam2 - ({double_literal(lam0)}) AS g_dl, "
        f"g_phi2 - {double_literal(phi0)} AS g_dp, g_phi2 + {double_literal(phi0)} AS g_sp0",
        f"{double_literal(a)} * {double_literal(GRID_F0)} / sqrt(1 - {double_literal(e2a)} * g_sp * g_sp) AS g_nua, "
        f"{double_literal(a)} * {double_literal(GRID_F0)} * (1 - {double_literal(e2a)}) / pow(1 - {double_literal(e2a)} * g_sp * g_sp, 1.5) AS g_rho, "
        f"{double_literal(b)} * {double_literal(GRID_F0)} * (({double_literal(1 + n + 1.25 * n ** 2 + 1.25 * n ** 3)}) * g_dp "
        f"- ({double_literal(3 * n + 3 * n ** 2 + 21.0 / 8 * n ** 3)}) * sin(g_dp) * cos(g_sp0) "
        f"+ ({double_literal(15.0 / 8 * n ** 2 + 15.0 / 8 * n ** 3)}) * sin(2 * g_dp) * cos(2 * g_sp0) "
        f"- ({double_literal(35.0 / 24 * n ** 3)}) * sin(3 * g_dp) * cos(3 * g_sp0)) AS g_m",
        "g_nua / g_rho - 1 AS g_eta2, g_tp * g_tp AS g_t2",
        f"g_m + ({double_literal(GRID_N0)}) AS g_i, g_nua / 2 * g_sp * g_cp AS g_ii, "
        "g_nua / 24 * g_sp * pow(g_cp, 3) * (5 - g_t2 + 9 * g_eta2) AS g_iii, "
        "g_nua / 720 * g_sp * pow(g_cp, 5) * (61 - 58 * g_t2 + g_t2 * g_t2) AS g_iiia, "
        "g_nua * g_cp AS g_iv, g_nua / 6 * pow(g_cp, 3) * (g_nua / g_rho - g_t2) AS g_v, "
        "g_nua / 120 * pow(g_cp, 5) * (5 - 18 * g_t2 + g_t2 * g_t2 + 14 * g_eta2 - 58 * g_t2 * g_eta2) AS g_vi",
        f"{double_literal(GRID_E0)} + g_iv * g_dl + g_v * pow(g_dl, 3) + g_vi * pow(g_dl, 5) AS {x}, "
        f"g_i + g_ii * pow(g_dl, 2) + g_iii * pow(g_dl, 4) + g_iiia * pow(g_dl, 6) AS {y}",
    ]
    query = f"({source})"
    for i, stage in enumerate(stages):
        query = f"(SELECT *, {stage} FROM {query} AS s{i})"
    return f"SELECT * EXCLUDE ({', '.join(_STAGE_COLUMNS)}) FROM {query} AS projected"
