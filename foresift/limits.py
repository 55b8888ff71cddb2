"""Size thresholds at which operators switch strategy. Each is configurable through the Spark session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config entry and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that a single task sorts or joins; larger keys are split across tasks.
BATCH_ROWS = Limit("spark.foresift.slabRows", 100_000)

# Maximum measured table size for a broadcast join; larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.foresift.broadcastBytes", 64 * 1024 * 1024)

# Maximum group size to scan as a single array; larger groups are first pruned using distributed prefix sums.
WALK_ROWS = Limit("spark.foresift.walkRows", 10_000)

# Rows per side of one tile in a blocked distance or similarity computation.
TILE_ROWS = Limit("spark.foresift.tileRows", 4_096)

# Maximum cardinality of a column expanded into columns, classes or dense indicators; exceeding it is an error.
MAX_CATEGORIES = Limit("spark.foresift.maxCategories", 10_000)

# Maximum potential leaf count for MLlib to hold a forest on the driver; larger forests use table-based training.
FOREST_LEAVES = Limit("spark.foresift.forestLeaves", 400_000)

# Maximum training rows for an MLlib forest of any depth; table-based training is much faster above this.
FOREST_ROWS = Limit("spark.foresift.forestRows", 50_000)

# Maximum bytes of binned rows for growing a subtree in one task; larger nodes first get a distributed split.
SUBTREE_BYTES = Limit("spark.foresift.subtreeBytes", 128 * 1024 * 1024)

# Maximum training rows for MLlib boosting (one copy per booster); larger datasets are binned once for all boosters.
BOOSTING_ROWS = Limit("spark.foresift.boostingRows", 50_000)

# Maximum topic model size, since MLlib does not partition the model; exceeding it is an error.
TOPIC_MODEL_BYTES = Limit("spark.foresift.topicModelBytes", 1024 * 1024 * 1024)

# Maximum document-term pairs for MLlib's per-document topic inference; larger inputs are processed in blocks.
TOPIC_PAIRS = Limit("spark.foresift.topicPairs", 100_000)

# Maximum independent fits or folds that one step runs concurrently. Each caches its own training rows.
CONCURRENT_JOBS = Limit("spark.foresift.concurrentJobs", 8)

# Cell count (rows x features) above which training data is compressed; also the per-core cache budget for active fits.
TRAINING_CELLS = Limit("spark.foresift.trainingCells", 16_000_000)
