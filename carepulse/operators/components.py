"""Connected components of a link table of any size.

Two steps alternate over the links until nothing changes: every record hands its larger
neighbours to its smallest one, then every record keeps only its smallest smaller neighbour
and hands it the others.  Chains shrink by more than half each time, so the number of rounds
grows with the logarithm of the longest chain, and no record ever gathers its neighbours in
one place: the smallest neighbour is a plain minimum, computed before rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Stored, so that the join that follows reads two plain tables: adaptive execution then
    broadcasts a small one and splits a record that has very many links."""
    return stored(links.groupBy("u").agg(F.min("v").alias("least")), "smallest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked record reaches, itself included.

    ``links`` has two columns of one orderable type; direction, repeats, links of a record to
    itself and links with a NULL end do not matter.  Records without a link to another record
    are not returned.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull().alias("x"), F.col(b).isNotNull().alias("y"))
    edges = stored(edges.where("x and y and u != v").select("u", "v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _smallest_neighbour(both)
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        larger = stored(larger.distinct(), "links")
        least = _smallest_neighbour(larger)
        handed = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(handed.unionByName(least.select("u", F.col("least").alias("v"))).distinct(), "links")
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
