"""Mix sources to target weights by allocating a token budget over a tree.

The budget is allocated top-down through domains and languages to sources. Each node's allocation
is capped at its capacity, and the shortfall is redistributed to its siblings; only what they cannot
cover goes to its parent's siblings. Each leaf then samples its documents epoch by epoch, in a
seeded order that differs per epoch, until its budget is exhausted.

Only token counts are sorted, in range partitions, so a skewed source is spread over many tasks.
The texts are filtered against one cutoff per leaf and are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import columns_except
from tillhouse.llm.text import word_count
from tillhouse.operators.running import with_preceding_sums
from tillhouse.session import materialize

ANY = "*"
# The plan is built on the driver and broadcast, so larger trees are rejected.
MAX_LEAVES = 200_000

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture.

    `levels` lists the columns that define a document's path in the tree. `weights` sets a node's
    weight relative to its siblings, by exact path such as `("web", "de")` or by wildcard path such
    as `(ANY, "de")`. Weights default to 1, and a weight of 0 excludes the node. `total_tokens` is
    the token budget, by default the corpus size. No document appears more than `max_epochs` times.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    levels: Sequence[str] = ("domain", "lang", "source")

    def __post_init__(self):
        if (
            self.max_epochs < 1
            or min([self.total_tokens or 0, *self.weights.values()]) < 0
        ):
            raise ValueError(
                "A recipe needs an epoch at least, and no negative weight or budget"
            )

    def weight(self, path: Path) -> Fraction:
        """Return a node's weight relative to its siblings."""
        wildcard_path = (*[ANY] * (len(path) - 1), path[-1])
        return Fraction(str(self.weights.get(path, self.weights.get(wildcard_path, 1))))


def mix_sources(
    docs: DataFrame, recipe: MixtureRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding `n_tokens` and a zero-based `epoch`.

    `tokens` gives a document's token count, by default its word count. Each leaf takes the longest
    prefix of its epochs that fits its budget, so it falls short by less than one document. If the
    budget exceeds the whole tree's capacity, the output is capped at that capacity.

    Documents without tokens are excluded. A null domain, language or source is treated as a regular
    node. Within a leaf, rows with the same or a null `doc_id` are sampled as a unit. The result is
    deterministic given the rows and seed. Existing `n_tokens` and `epoch` columns are replaced.
    """
    docs_with_counts = docs.select(
        struct(*columns_except(docs, "n_tokens", "epoch")).alias("row"),
        array(*(col(level).cast("string") for level in recipe.levels)).alias("path"),
        "doc_id",
        (word_count("text") if tokens is None else tokens.cast("long")).alias(
            "n_tokens"
        ),
    )
    token_counts = materialize(docs_with_counts.drop("row")).filter("n_tokens > 0")
    plan = broadcast(_plan_epochs(token_counts, recipe))
    sample_hash = xxhash64(lit(recipe.seed), "full_epochs", "doc_id")

    partial_epoch = (
        token_counts.join(plan.filter("remainder > 0"), "path")
        .groupBy("leaf", "remainder", sample_hash.alias("draw"))
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    cutoffs = (
        with_preceding_sums(partial_epoch, ["leaf"], ["draw"], ["tokens"])
        .filter("tokens_before + tokens <= remainder")
        .groupBy("leaf")
        .agg(F.max("draw").alias("cutoff"))
    )
    num_epochs = col("full_epochs") + when(sample_hash <= col("cutoff"), 1).otherwise(0)
    repeats = when(
        col("n_tokens") > 0, array_repeat("n_tokens", num_epochs.cast("int"))
    )
    return (
        docs_with_counts.join(plan, "path")
        .join(broadcast(cutoffs), "leaf", "left")
        .select("row", posexplode(repeats).alias("epoch", "n_tokens"))
        .select("row.*", "n_tokens", "epoch")
    )


def allocate_leaf_budgets(
    leaf_tokens: Mapping[Path, int], recipe: MixtureRecipe
) -> dict[Path, int]:
    """Return the token budget for each leaf, given the tokens available in each."""
    children: dict[Path, set[Path]] = defaultdict(set)
    capacity: dict[Path, int] = defaultdict(int)
    for leaf, tokens in leaf_tokens.items():
        nodes = [leaf[: depth + 1] for depth in range(len(leaf))]
        if all(map(recipe.weight, nodes)):
            for node in nodes:
                children[node[:-1]].add(node)
                capacity[node] += tokens * recipe.max_epochs

    budgets = dict.fromkeys(leaf_tokens, 0)

    def allocate(node: Path, budget: int) -> None:
        if node in leaf_tokens:
            budgets[node] = budget
            return
        # Start with the lowest capacity per weight so any shortfall goes to the remaining siblings.
        siblings = sorted(
            children[node],
            key=lambda child: (capacity[child] / recipe.weight(child), repr(child)),
        )
        remaining_weight = sum(map(recipe.weight, siblings))
        for child in siblings:
            allocation = min(
                capacity[child], -(-budget * recipe.weight(child) // remaining_weight)
            )
            allocate(child, allocation)
            budget -= allocation
            remaining_weight -= recipe.weight(child)

    allocate(
        (),
        (
            sum(leaf_tokens.values())
            if recipe.total_tokens is None
            else recipe.total_tokens
        ),
    )
    return budgets


def _plan_epochs(token_counts: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Compute each leaf's `full_epochs` and the `remainder` of tokens for a final partial epoch."""
    leaves = (
        token_counts.groupBy("path")
        .agg(F.sum("n_tokens"))
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"The tree has more than {MAX_LEAVES} leaves; group the small sources"
        )
    leaf_tokens = {tuple(path): tokens for path, tokens in leaves}
    budgets = allocate_leaf_budgets(leaf_tokens, recipe)
    epochs = [divmod(budgets[path], tokens) for path, tokens in leaf_tokens.items()]
    plan = {
        "path": pa.array(list(leaf_tokens), pa.list_(pa.string())),
        "leaf": pa.array(range(len(leaf_tokens)), pa.int32()),
        "full_epochs": pa.array([full_epochs for full_epochs, _ in epochs], pa.int64()),
        "remainder": pa.array([remainder for _, remainder in epochs], pa.int64()),
    }
    return token_counts.sparkSession.createDataFrame(pa.table(plan))
