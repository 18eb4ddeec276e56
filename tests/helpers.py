import math


def norm(v, digits=6):
    """Comparable form of a value: floats rounded, NaN as a token, structs as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits) + 0.0
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v if isinstance(v, (int, str, bool)) else str(v)


def as_rows(records, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)
