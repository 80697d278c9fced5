"""Reading and landing raw extracts."""

from starloom.sources.raw import RAW_KEYS, RawLayer, read_raw

__all__ = ["RAW_KEYS", "RawLayer", "read_raw"]
