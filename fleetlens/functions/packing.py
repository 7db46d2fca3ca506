"""Arrow-batched packing of numeric arrays into raw little-endian bytes.

Kept in its own module so the pandas UDF type hints are real types (the UDF
kind is inferred from them).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.BinaryType())
def _pack_float64(windows: pd.Series) -> pd.Series:
    out = []
    for w in windows:
        if w is None:
            out.append(None)
            continue
        rows = [np.asarray([np.nan if x is None else x for x in r], dtype="<f8") for r in w]
        out.append(np.concatenate(rows).astype("<f8").tobytes() if rows else b"")
    return pd.Series(out, dtype=object)


def pack_float64(col) -> Column:
    """Array of double arrays -> float64 little-endian bytes, row-major, nulls as NaN."""
    return _pack_float64(F.col(col) if isinstance(col, str) else col)
