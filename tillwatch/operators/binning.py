"""JVM-side binning of numeric columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from tillwatch.functions.sql import parse_expressions


def bucketize(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``edges`` with its bin index: the number of edges <= its value.

    Nulls are preserved. Each column needs at least one edge, and edges must be in ascending order.
    """
    # Add zero to normalise -0.0, which Bucketizer would otherwise sort below 0.0.
    bucketizer = Bucketizer(
        inputCols=list(edges),
        outputCols=[f"_bin_{name}" for name in edges],
        splitsArray=[
            [-math.inf, *(e + 0.0 for e in edges[name]), math.inf] for name in edges
        ],
        handleInvalid="keep",
    )
    doubles_df = df.withColumns(
        parse_expressions(**{name: f"{name} + 0D" for name in edges})
    )
    bin_indices = parse_expressions(
        **{name: f"int(floor(_bin_{name}))" for name in edges}
    )
    return (
        bucketizer.transform(doubles_df)
        .withColumns(bin_indices)
        .drop(*bucketizer.getOutputCols())
    )
