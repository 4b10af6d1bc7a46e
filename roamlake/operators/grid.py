"""A global grid of roughly square cells, used to turn distance joins into equi-joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.functions.geo import KM_PER_DEGREE

# Pad search radii by this many degrees (1 cm) so that no cell is missed because of floating-point error.
MARGIN_DEGREES = 1e-7


def cell_number(row: Column, column: Column) -> Column:
    """Pack a row index and a column index into one bigint. Each must fit in an int."""
    return row * (1 << 32) + column


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands ``cell_km`` high, each divided into as many cells of that width as fit.

    Cell sizes and radii can be columns, which allows a different resolution for each row.
    """

    cell_km: float | Column

    @property
    def _degrees(self) -> float | Column:
        return self.cell_km / KM_PER_DEGREE

    def _band(self, lat: Column) -> Column:
        return F.floor(lat / self._degrees)

    def _cells_around(self, band: Column) -> Column:
        mid_lat = F.radians((band + 0.5) * self._degrees)
        return F.greatest(F.floor(F.cos(mid_lat) * (360 / self._degrees)), F.lit(1))

    @staticmethod
    def _column(lon: Column) -> Column:
        return F.floor(lon / 360 * F.col("_around"))

    def _numbered(self, with_band: DataFrame, column: Column) -> DataFrame:
        return (
            with_band.withColumn("_around", self._cells_around(F.col("_band")))
            .withColumn("_column", column)
            .withColumn(
                "cell", cell_number(F.col("_band"), F.pmod("_column", "_around"))
            )
            .drop("_band", "_around", "_column")
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point's ``lat`` and ``lon``."""
        return self._numbered(
            points.withColumn("_band", self._band(F.col("lat"))),
            self._column(F.col("lon")),
        )

    def cover(self, points: DataFrame, km: float | Column) -> DataFrame:
        """Replicate each point to every ``cell`` that may contain a location within ``km`` of it."""
        lat = F.col("lat")
        lon = F.col("lon")
        lon_delta = F.col("_sideways")
        radius_deg = km / KM_PER_DEGREE + MARGIN_DEGREES
        max_delta = F.degrees(
            F.asin(
                F.least(
                    F.sin(F.radians(F.lit(radius_deg))) / F.cos(F.radians(lat)),
                    F.lit(1),
                )
            )
        )
        contains_pole = F.abs(lat) + radius_deg >= 90
        bands = F.sequence(self._band(lat - radius_deg), self._band(lat + radius_deg))
        with_band = points.withColumn(
            "_sideways", F.when(contains_pole, 180).otherwise(max_delta)
        ).withColumn("_band", F.explode(bands))
        west = self._column(lon - lon_delta)
        east = F.least(self._column(lon + lon_delta), west + F.col("_around") - 1)
        return self._numbered(with_band, F.explode(F.sequence(west, east))).drop(
            "_sideways"
        )
