"""A random forest trained with Spark ML and compiled to a SQL expression for inference."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, lit, xxhash64

from reelspark.config import SEED
from reelspark.workspace import materialize_measured, new_scratch_path


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Training uses at most ``max_examples`` distinct examples, sampled by hash."""

    n_trees: int = 24
    max_depth: int = 7
    max_examples: int = 20_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.max_examples) < 1:
            raise ValueError(
                f"n_trees, max_depth and max_examples must be positive: {self}"
            )


@dataclass(frozen=True)
class Forest:
    """A trained forest. Each tree is a nested SQL conditional over the ``{features}`` array placeholder."""

    trees: tuple[str, ...]

    def probability_sql(self, features: str) -> str:
        """Return SQL for the positive-class probability of the ``features`` array, averaged over all trees."""
        return (
            f"({' + '.join(self.trees).format(features=features)}) / {len(self.trees)}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest to a new directory."""
        spark.range(1).select(lit(list(self.trees)).alias("trees")).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by :meth:`save`. The trees are executed as SQL, so only load from trusted paths."""
        return cls(tuple(spark.read.parquet(path).first().trees))


def train_forest(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Train a forest on rows of ``features`` (an array of doubles) and a boolean ``label``.

    Rows with a null label are ignored. With no negative examples the forest always predicts 1; with
    only negative examples it always predicts 0.
    """
    labelled = (
        examples.filter(col("label").isNotNull())
        .select("features", col("label").cast("double"))
        .distinct()
    )
    sample = labelled.orderBy(xxhash64(lit(settings.seed), "features", "label")).limit(
        settings.max_examples
    )
    is_positive = col("label") == 1
    sample, label_counts = materialize_measured(
        sample, yes=count_if(is_positive), no=count_if(~is_positive)
    )
    if not label_counts["yes"] or not label_counts["no"]:
        return Forest(("0D" if label_counts["no"] else "1D",))
    classifier = RandomForestClassifier(
        numTrees=settings.n_trees, maxDepth=settings.max_depth, seed=settings.seed
    )
    model = classifier.fit(sample.withColumn("features", array_to_vector("features")))
    # The model object does not expose its tree nodes as a table, so save it and read them back from Parquet.
    model_path = new_scratch_path(examples.sparkSession, "forest")
    model.write().save(model_path)
    node_rows = examples.sparkSession.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    return Forest(
        tuple(_node_to_sql(nodes, tree_id, 0) for tree_id in range(settings.n_trees))
    )


def _node_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)!r}D"
    condition = f"{{features}}[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"if({condition}, {_node_to_sql(nodes, tree_id, node.leftChild)}, {_node_to_sql(nodes, tree_id, node.rightChild)})"
