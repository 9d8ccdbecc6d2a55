"""DataFrame operators: each takes and returns DataFrames and stays lazy,
except where noted (a watermark or a handful of scalars is read back)."""
