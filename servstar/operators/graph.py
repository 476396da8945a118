"""Connected groups of customers and suppliers linked by shared requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.operators.components import connected_components


def supplier_customer_components(facts: DataFrame) -> DataFrame:
    """One row per linked node: tipo (cliente/fornitore), id, and its component's least customer id.

    Nodes carry their type as a prefix under which every customer sorts before
    every supplier, so the least node of a component is its least customer.
    """
    edges = facts.where(F.col("cliente_id").isNotNull() & F.col("fornitore_id").isNotNull()).select(
        F.concat(F.lit("c"), "cliente_id").alias("a"), F.concat(F.lit("f"), "fornitore_id").alias("b"))
    tipo = F.when(F.col("node").startswith("c"), "cliente").otherwise("fornitore")
    return connected_components(edges).select(
        tipo.alias("tipo"), F.expr("substring(node, 2)").alias("id"), F.expr("substring(component, 2)").alias("componente"))
