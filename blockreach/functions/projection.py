"""WGS84 degrees to EPSG:3116 metres as column arithmetic.

EPSG:3116 (MAGNA-SIRGAS / Colombia Bogota zone) is a transverse Mercator
projection on the GRS80 ellipsoid with no datum shift from WGS84.  The
forward map uses the Krueger series to sixth order in the third flattening
(Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 2011), which is far below a millimetre inside a zone.

The same formula is written twice over one set of constants: once for Python
floats (checks, small lookups) and once as Spark column expressions, so the
projection of a whole layer stays inside the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    a: float
    inv_f: float
    lat0_deg: float
    lon0_deg: float
    k0: float
    false_easting: float
    false_northing: float

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def big_a(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0 + n**6 / 256.0)

    @property
    def alphas(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180
            - 127 * n**5 / 288 + 7891 * n**6 / 37800,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440
            + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
            61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880
            + 167603 * n**6 / 181440,
            49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
            34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
            212378941 * n**6 / 319334400,
        )

    def _xi_eta(self, lon: float, lat: float) -> tuple[float, float]:
        phi = math.radians(lat)
        lam = math.radians(lon - self.lon0_deg)
        e = self.e
        s = math.sin(phi)
        tau = math.sinh(math.atanh(s) - e * math.atanh(e * s))
        xi_p = math.atan2(tau, math.cos(lam))
        eta_p = math.asinh(math.sin(lam) / math.hypot(tau, math.cos(lam)))
        xi, eta = xi_p, eta_p
        for j, al in enumerate(self.alphas, start=1):
            xi += al * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
            eta += al * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
        return xi, eta

    @property
    def xi0(self) -> float:
        return self._xi_eta(self.lon0_deg, self.lat0_deg)[0]

    def forward(self, lon: float, lat: float) -> tuple[float, float]:
        xi, eta = self._xi_eta(lon, lat)
        x = self.false_easting + self.k0 * self.big_a * eta
        y = self.false_northing + self.k0 * self.big_a * (xi - self.xi0)
        return x, y

    def conformal_columns(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """(xi', eta'): the spherical transverse Mercator coordinates, step one."""
        e = self.e
        phi = F.radians(lat)
        lam = F.radians(lon - F.lit(self.lon0_deg))
        s = F.sin(phi)
        tau = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))
        cos_lam = F.cos(lam)
        return F.atan2(tau, cos_lam), F.asinh(F.sin(lam) / F.sqrt(tau * tau + cos_lam * cos_lam))

    def series_columns(self, xi_p: Column, eta_p: Column) -> tuple[Column, Column]:
        """(x, y) from (xi', eta'), step two: the Krueger series."""
        xi = xi_p
        eta = eta_p
        for j, al in enumerate(self.alphas, start=1):
            xi = xi + F.lit(al) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
            eta = eta + F.lit(al) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
        ka = self.k0 * self.big_a
        x = F.lit(self.false_easting) + F.lit(ka) * eta
        y = F.lit(self.false_northing) + F.lit(ka) * (xi - F.lit(self.xi0))
        return x, y

    def forward_columns(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """The same map as :meth:`forward`, as Spark expressions."""
        e = self.e
        phi = F.radians(lat)
        lam = F.radians(lon - F.lit(self.lon0_deg))
        s = F.sin(phi)
        tau = F.sinh(F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s))
        cos_lam = F.cos(lam)
        xi_p = F.atan2(tau, cos_lam)
        eta_p = F.asinh(F.sin(lam) / F.sqrt(tau * tau + cos_lam * cos_lam))
        xi = xi_p
        eta = eta_p
        for j, al in enumerate(self.alphas, start=1):
            xi = xi + F.lit(al) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
            eta = eta + F.lit(al) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
        ka = self.k0 * self.big_a
        x = F.lit(self.false_easting) + F.lit(ka) * eta
        y = F.lit(self.false_northing) + F.lit(ka) * (xi - F.lit(self.xi0))
        return x, y


# EPSG:3116 parameters: GRS80 ellipsoid (semi-major axis 6378137 m, inverse
# flattening 298.257222101), latitude of origin 4.596200416667 N, central
# meridian 74.077507916667 W, scale factor 1, false easting and northing
# 1,000,000 m.
BOGOTA_TM = TransverseMercator(
    a=6378137.0,
    inv_f=298.257222101,
    lat0_deg=4.596200416667,
    lon0_deg=-74.077507916667,
    k0=1.0,
    false_easting=1000000.0,
    false_northing=1000000.0,
)

PROJECTIONS = {3116: BOGOTA_TM}


def projection_for(source_srid: int, target_srid: int):
    """Vertex map between two supported systems; unknown systems are refused."""
    if source_srid == target_srid:
        return lambda x, y: (x, y)
    if source_srid == 4326 and target_srid in PROJECTIONS:
        return PROJECTIONS[target_srid].forward_columns
    raise ValueError(f"unsupported reprojection from EPSG:{source_srid} to EPSG:{target_srid}")


def projection_steps(source_srid: int, target_srid: int):
    """The same map as :func:`projection_for`, split into steps.

    Inside higher-order array functions Spark does not share repeated
    subexpressions, so a one-step formula recomputes its inner terms for
    every use.  Applying the steps one after another, each over the output of
    the last, computes every intermediate once per vertex.
    """
    if source_srid == target_srid:
        return []
    if source_srid == 4326 and target_srid in PROJECTIONS:
        tm = PROJECTIONS[target_srid]
        return [tm.conformal_columns, tm.series_columns]
    raise ValueError(f"unsupported reprojection from EPSG:{source_srid} to EPSG:{target_srid}")
