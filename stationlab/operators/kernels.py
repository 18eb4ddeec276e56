"""NumPy kernels that run inside Spark tasks (``mapInPandas``).

Spark partitions and shuffles the work; a kernel only reduces one partition's
Arrow batches. Kernels import what they need inside the function and use
nothing else from this package, so the module is shipped to executors by
value and works even where the package is not installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pairwise_moments(batches, k: int):
    """Per partition: pairwise-complete co-moments of ``k`` centred columns.

    For each ordered pair (a, b), over rows where both are present: count,
    sums, sums of squares, cross sum, and the range of each side (so a
    constant side is detected exactly, not through a rounding-prone variance).
    """
    import numpy as np
    import pandas as pd

    n = np.zeros((k, k))
    sa = np.zeros((k, k))
    saa = np.zeros((k, k))
    sab = np.zeros((k, k))
    amin = np.full((k, k), np.inf)
    amax = np.full((k, k), -np.inf)
    for pdf in batches:
        x = pdf.to_numpy(dtype="float64", na_value=np.nan)
        m = ~np.isnan(x)
        x0 = np.where(m, x, 0.0)
        mf = m.astype("float64")
        n += mf.T @ mf
        sa += x0.T @ mf
        saa += (x0 * x0).T @ mf
        sab += x0.T @ x0
        for j in range(k):
            rows = x[m[:, j]]
            if rows.shape[0]:
                amin[:, j] = np.fmin(amin[:, j], np.nanmin(np.where(np.isnan(rows), np.inf, rows), axis=0))
                amax[:, j] = np.fmax(amax[:, j], np.nanmax(np.where(np.isnan(rows), -np.inf, rows), axis=0))
    ai, bi = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
    yield pd.DataFrame({
        "a": ai.ravel().astype("int32"), "b": bi.ravel().astype("int32"),
        "n": n.ravel(), "sa": sa.ravel(), "sb": sa.T.ravel(), "saa": saa.ravel(), "sbb": saa.T.ravel(),
        "sab": sab.ravel(), "amin": amin.ravel(), "amax": amax.ravel(), "bmin": amin.T.ravel(),
        "bmax": amax.T.ravel(),
    })



def crs_from_prj(prj_text):
    """EPSG code of a geographic WKT definition we recognise, else the text."""
    if prj_text is None:
        return None
    text = prj_text.strip()
    upper = text.upper()
    if upper.startswith("GEOGCS"):
        if "GDA_1994" in upper or "GDA94" in upper:
            return "EPSG:4283"
        if "WGS_1984" in upper or "WGS 84" in upper or "WGS84" in upper:
            return "EPSG:4326"
    return text


# Shape types that hold polygons: Polygon, PolygonZ, PolygonM.
POLYGON_TYPES = (5, 15, 25)


def polygon_records(shp: bytes):
    """(record index, rings) for every polygon record of a main file.

    Records are numbered from 0 in file order, matching attribute rows.
    """
    import struct

    if len(shp) < 100 or struct.unpack(">i", shp[0:4])[0] != 9994:
        raise ValueError("not a shapefile main file")
    total = struct.unpack(">i", shp[24:28])[0] * 2
    pos, index = 100, 0
    end = min(total, len(shp))
    while pos + 8 <= end:
        length = struct.unpack(">i", shp[pos + 4:pos + 8])[0] * 2
        body = shp[pos + 8:pos + 8 + length]
        pos += 8 + length
        shape_type = struct.unpack("<i", body[0:4])[0] if len(body) >= 4 else 0
        if shape_type in POLYGON_TYPES:
            num_parts, num_points = struct.unpack("<ii", body[36:44])
            parts = list(struct.unpack(f"<{num_parts}i", body[44:44 + 4 * num_parts]))
            base = 44 + 4 * num_parts
            coords = struct.unpack(f"<{2 * num_points}d", body[base:base + 16 * num_points])
            bounds = parts + [num_points]
            rings = []
            for p in range(num_parts):
                ring = [{"x": coords[2 * i], "y": coords[2 * i + 1]} for i in range(bounds[p], bounds[p + 1])]
                rings.append(ring)
            yield index, rings
        index += 1


def dbf_rows(dbf: bytes, encoding: str = "utf-8"):
    """Attribute rows of a dBase table as dicts (numbers parsed, text stripped)."""
    import struct

    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and dbf[pos] != 0x0D:
        desc = dbf[pos:pos + 32]
        name = desc[0:11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, chr(desc[11]), desc[16], desc[17]))
        pos += 32
    rows = []
    for r in range(n_records):
        start = header_len + r * record_len
        rec = dbf[start:start + record_len]
        values = {}
        off = 1
        for name, ftype, length, decimals in fields:
            raw = rec[off:off + length]
            off += length
            if ftype in ("N", "F"):
                text = raw.decode("ascii").strip()
                if not text or set(text) <= {"*"}:
                    values[name] = None
                elif ftype == "N" and decimals == 0:
                    values[name] = int(text)
                else:
                    values[name] = float(text)
            else:
                values[name] = raw.decode(encoding).rstrip(" \x00")
        rows.append(values)
    return rows


def layer_decoder(id_field, label_field):
    """A ``mapInPandas`` function turning grouped layer files into zone rows."""

    def decode(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for layer in pdf.itertuples(index=False):
                encoding = "utf-8"
                if layer.cpg is not None:
                    encoding = bytes(layer.cpg).decode("ascii").strip() or "utf-8"
                attrs = dbf_rows(bytes(layer.dbf), encoding) if layer.dbf is not None else []
                prj = bytes(layer.prj).decode("utf-8") if layer.prj is not None else None
                crs = crs_from_prj(prj)
                for index, rings in polygon_records(bytes(layer.shp)):
                    a = attrs[index] if index < len(attrs) else {}
                    zid = a.get(id_field)
                    out.append({"zone_id": None if zid is None else int(zid), "label": a.get(label_field),
                                "crs": crs, "rings": rings})
            yield pd.DataFrame(out, columns=["zone_id", "label", "crs", "rings"])

    return decode


cloudpickle.register_pickle_by_value(sys.modules[__name__])
