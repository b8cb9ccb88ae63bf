"""Connected components of a bipartite graph, by min-label propagation.

Entities (customer ids) link to attribute values (a phone number, an e-mail
address). Two entities are connected when a path of shared attributes joins them.
Instead of materialising entity-entity pairs (quadratic in a popular attribute),
labels flow entity -> attribute -> entity:

* an attribute's label is the smallest label among its entities (a grouped
  ``min``, partially aggregated, so an attribute shared by a third of all entities
  is reduced map-side);
* an entity's label is the smallest of its own and its attributes' labels;
* a pointer-jumping step replaces each label by the label of the entity it names,
  which shortens long chains.

Labels only decrease and every label is an entity id of the same component, so
the fixpoint labels every entity with the smallest id of its component. Each
round is checkpointed to cut lineage; the loop stops when no label changes.

Two joins are keyed by values that can be hot: edges meet attribute labels by
attribute (a popular phone number), and pointer jumping meets labels by label (a
giant component). The other side holds one row per key in both. Adaptive execution
can split a hot partition only where that side is shuffled for the join; an aggregate
that is already partitioned on the key leaves the hot partition to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.sources.storage import checkpointed


class NoConvergence(RuntimeError):
    """The propagation did not reach a fixpoint within the allowed rounds."""


def component_labels(edges: DataFrame, entity: str = "entity", attribute: str = "attribute",
                     max_rounds: int = 200) -> DataFrame:
    """(entity, label): the smallest entity id connected to each entity through shared attributes.

    ``edges`` holds (entity, attribute) pairs; entities without edges are not
    included (callers add them as their own components).
    """
    edges = checkpointed(edges.select(F.col(entity).alias("e"), F.col(attribute).alias("a")).distinct())
    labels = checkpointed(edges.select("e").distinct().withColumn("label", F.col("e")))
    for _ in range(max_rounds):
        attr_label = edges.join(labels, "e").groupBy("a").agg(F.min("label").alias("al"))
        offered = edges.join(attr_label, "a").groupBy("e").agg(F.min("al").alias("offer"))
        step = (labels.join(offered, "e", "left")
                .select("e", F.least("label", F.coalesce("offer", "label")).alias("label")))
        # Pointer jumping: take the label of the entity named by the label.
        target = step.select(F.col("e").alias("t"), F.col("label").alias("tl"))
        jumped = (step.join(target, step["label"] == target["t"], "left")
                  .select("e", F.least("label", F.coalesce("tl", "label")).alias("label")))
        jumped = checkpointed(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "e")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("e").alias(entity), "label")
    raise NoConvergence(f"labels still changing after {max_rounds} rounds")
