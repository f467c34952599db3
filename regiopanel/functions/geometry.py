"""Structural checks of well-known-binary polygons.

Spark has no built-in WKB parser, so the check runs as a pandas UDF: Arrow
hands each task a batch of geometries and this small helper walks each blob's
header and counts. Coordinates are checked with numpy on the whole ring.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

POLYGON, MULTIPOLYGON = 3, 6


class _Bad(Exception):
    pass


def _polygon(buf: bytes, pos: int, order: str) -> int:
    """Check a polygon body starting at its ring count; return the end offset."""
    if pos + 4 > len(buf):
        raise _Bad("truncated")
    (rings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    for _ in range(rings):
        if pos + 4 > len(buf):
            raise _Bad("truncated")
        (points,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        end = pos + 16 * points
        if end > len(buf):
            raise _Bad("truncated")
        if points < 4:
            raise _Bad("short_ring")
        xy = np.frombuffer(buf, dtype=np.dtype("<f8" if order == "<" else ">f8"), count=2 * points, offset=pos)
        if not np.isfinite(xy).all():
            raise _Bad("non_finite")
        if xy[0] != xy[-2] or xy[1] != xy[-1]:
            raise _Bad("open_ring")
        pos = end
    return pos


def _header(buf: bytes, pos: int) -> tuple[str, int, int]:
    if pos + 5 > len(buf):
        raise _Bad("truncated")
    flag = buf[pos]
    if flag not in (0, 1):
        raise _Bad("bad_byte_order")
    order = "<" if flag == 1 else ">"
    (kind,) = struct.unpack_from(order + "I", buf, pos + 1)
    return order, kind, pos + 5


def wkb_problem(blob: bytes | None) -> str | None:
    """None for a valid Polygon or MultiPolygon WKB, else a short reason.

    Valid means: either byte order, type Polygon or MultiPolygon (of Polygons),
    counts that consume the blob exactly, rings of at least four points whose
    first and last points are equal, and only finite coordinates.
    """
    if blob is None:
        return "null_geometry"
    buf = bytes(blob)
    try:
        order, kind, pos = _header(buf, 0)
        if kind == POLYGON:
            pos = _polygon(buf, pos, order)
        elif kind == MULTIPOLYGON:
            if pos + 4 > len(buf):
                raise _Bad("truncated")
            (parts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            for _ in range(parts):
                sub_order, sub_kind, pos = _header(buf, pos)
                if sub_kind != POLYGON:
                    raise _Bad("bad_type")
                pos = _polygon(buf, pos, sub_order)
        else:
            raise _Bad("bad_type")
        if pos != len(buf):
            raise _Bad("trailing_bytes")
    except _Bad as bad:
        return str(bad)
    return None


@F.pandas_udf(StringType())
def geometry_problem(blobs: pd.Series) -> pd.Series:
    """Vectorised entry point: the reason each geometry is unusable, or null."""
    return blobs.map(wkb_problem)


def gpkg_to_wkb(blob: bytes | None) -> bytes | None:
    """Strip the GeoPackage binary header (magic, flags, SRS id, envelope) to plain WKB."""
    if blob is None:
        return None
    buf = bytes(blob)
    if len(buf) < 8 or buf[:2] != b"GP":
        return buf
    flags = buf[3]
    envelope = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get((flags >> 1) & 0x07, 0)
    return buf[8 + envelope:]
