"""Train a random forest with MLlib and compile it to a SQL expression for scoring."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_TREES = 21
MAX_DEPTH = 8
SEED = 7
NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL templates, where ``{features}`` is a placeholder for an array of doubles.

    Unlike a model's ``transform``, an expression can score array elements within their row,
    which avoids an explode and a join.
    """

    trees: tuple[str, ...]

    def vote_share(self, features: str) -> str:
        """Return SQL for the fraction of trees that predict the positive class for the array named ``features``."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}".format(
            features=features
        )


def fit_forest(
    examples: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH
) -> Forest:
    """Fit a forest on ``features`` (array of doubles) and a boolean ``label``. Raise ``ValueError`` on empty input."""
    if examples.isEmpty():
        raise ValueError("a forest needs at least one labelled example")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=SEED
    )
    training_data = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    nodes = NODE_PATTERN.finditer(classifier.fit(training_data).toDebugString)
    return Forest(tuple(_subtree_to_sql(nodes) for _ in range(num_trees)))


def _subtree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from a preorder node iterator and convert it to SQL."""
    node = next(nodes)
    if node["vote"]:
        return str(round(float(node["vote"])))
    return f"if({{features}}[{node['feature']}] <= {node['limit']}D, {_subtree_to_sql(nodes)}, {_subtree_to_sql(nodes)})"
