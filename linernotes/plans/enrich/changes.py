"""Change detection between the graph and each artist's latest landed facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import is_filled
from linernotes.operators.skew import skew_join
from linernotes.plans.enrich.biography import (
    LINKED_FIELDS,
    OWN_FIELDS,
    eligible_links,
    field_values,
)
from linernotes.plans.view.current import get_current_facts


def fact_changes(landed_facts: DataFrame, triples: DataFrame) -> DataFrame:
    """Return ``(id, field, value, change)`` for each value 'added' to or 'removed' from the graph.

    Fields are compared as sets of values, which avoids building their Cartesian product. Age is
    excluded because it changes over time without any change to the graph.
    """
    links = eligible_links(triples, landed_facts)
    entity_values = field_values(triples, links).filter(F.col("field") != "id")
    new = (
        skew_join(entity_values, links, "s")
        .select("id", "field", "value")
        .union(links.select("id", F.lit("human"), "s"))
    )
    old = get_current_facts(landed_facts).unpivot(
        "id", ["human", *OWN_FIELDS, *LINKED_FIELDS], "field", "value"
    )
    combined = new.withColumn("is_new", F.lit(True)).union(
        old.withColumn("is_new", F.lit(False))
    )
    change_type = F.when(F.every("is_new"), "added").when(~F.some("is_new"), "removed")
    return (
        combined.filter(is_filled(F.col("value")))
        .groupBy("id", "field", "value")
        .agg(change_type.alias("change"))
        .filter(F.col("change").isNotNull())
    )
