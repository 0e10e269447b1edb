"""Model store: numbered models persisted as Parquet, with one row per tree node."""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwatch.functions.features import MODEL_FEATURES
from tillwatch.models.forest import Forest, Node
from tillwatch.sources.datasets import MODELS
from tillwatch.sources.folders import Folder

# Models are sent to every scoring task, so this size limit is enforced on load.
MAX_NODES = 1_000_000


def load_model(spark: SparkSession, store: str, model_no: int) -> Forest:
    """Load a model, defaulting to the production features if it has no saved feature list."""
    models_df = MODELS.read_at(spark, store)
    nodes_df = models_df.filter(col("model_no") == model_no).select(
        "features", *Node._fields
    )
    node_columns = nodes_df.limit(MAX_NODES + 1).toArrow().to_pydict()
    feature_lists = node_columns.pop("features")
    if not feature_lists:
        raise LookupError(f"{store} has no model {model_no}")
    if len(feature_lists) > MAX_NODES:
        raise ValueError(f"model {model_no} in {store} has more than {MAX_NODES} nodes")
    features = tuple(feature_lists[0] or MODEL_FEATURES)
    return Forest(features, tuple(sorted(map(Node, *node_columns.values()))))


def save_model(spark: SparkSession, model: Forest, store: str) -> int:
    """Save a model and its ordered features under the next model number, and return the number."""
    folder = Folder(spark, store)
    model_no = 1
    if folder.names("[!._]*"):
        model_no += MODELS.read_at(spark, store).agg(F.max("model_no")).first()[0] or 0
    nodes_df = (
        spark.createDataFrame(
            pa.Table.from_pylist([node._asdict() for node in model.nodes])
        )
        .withColumns({"model_no": lit(model_no), "features": lit(list(model.features))})
        .to(StructType.fromDDL(MODELS.schema))
    )
    with folder.committing(f"model-{model_no:06d}") as staging:
        nodes_df.coalesce(1).write.parquet(staging.location)
    return model_no
