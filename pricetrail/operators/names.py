"""Report file names and item spelling variants.

Names stay verbatim in every report; the spelling key only groups names for
review.  All work here runs over the distinct names of the ledger (the
catalogue), never over its rows, except for the final sales counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.names import safe_file_name, simple_file_name, spelling_key
from pricetrail.operators.components import connected_components
from pricetrail.operators.explore import item_counts
from pricetrail.operators.filters import containing

MIN_FUZZY_LENGTH = 8


def token_items(sales: DataFrame, token: str) -> DataFrame:
    """Distinct non-null names containing ``token``."""
    return containing(sales, token).select("item").distinct()


def safe_file_names(sales: DataFrame, token: str) -> DataFrame:
    """Report file name of each item containing ``token``."""
    return token_items(sales, token).select("item", safe_file_name("item").alias("file_name"))


def simple_file_names(sales: DataFrame, token: str) -> DataFrame:
    """Change-log file name of each item containing ``token``."""
    return token_items(sales, token).select("item", simple_file_name("item").alias("file_name"))


def file_name_collisions(sales: DataFrame, token: str) -> DataFrame:
    """Items whose report file name is shared with another item."""
    named = safe_file_names(sales, token)
    shared = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("items_sharing"))
    return (
        named.join(shared.where(F.col("items_sharing") > 1), "file_name")
        .select("file_name", "item", "items_sharing")
    )


def name_keys(sales: DataFrame) -> DataFrame:
    """Distinct names with their ledger row count and spelling key."""
    return item_counts(sales).select("item", "sales", spelling_key("item").alias("key"))


def name_variants(sales: DataFrame) -> DataFrame:
    """Names whose non-empty spelling key is shared with another name."""
    keys = name_keys(sales).where(F.length("key") > 0)
    groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("names_in_group"))
    return keys.join(groups.where(F.col("names_in_group") > 1), "key").select(
        F.col("key").alias("variant_key"), "item", "sales", "names_in_group"
    )


def _key_links(keys: DataFrame, min_length: int) -> DataFrame:
    """Edges (a, b) between distinct spelling keys at edit distance 1, both at
    least ``min_length`` long, without comparing all pairs.

    Every key emits its one-character deletions.  Keys sharing a deletion at
    the same position differ by one substitution, so all members of such a
    group are linked to the group's least key (a star, not all pairs).  A key
    whose deletion equals another key differs from it by one insertion.
    """
    long_keys = keys.where(F.length("key") >= min_length).select("key").distinct()
    idx = F.sequence(F.lit(1), F.length("key"))
    dels = long_keys.select("key", F.explode(idx).alias("pos")).select(
        "key",
        "pos",
        F.concat(F.expr("substring(key, 1, pos - 1)"), F.expr("substring(key, pos + 1)")).alias(
            "variant"
        ),
    )
    # Substitutions: a star from each (variant, pos) group's least key.
    groups = dels.groupBy("variant", "pos").agg(F.min("key").alias("hub"))
    subs = dels.join(groups, ["variant", "pos"]).where(F.col("key") != F.col("hub")).select(
        F.col("key").alias("a"), F.col("hub").alias("b")
    )
    # Insertions: the deletion of a longer key is itself a key.
    ins = dels.join(long_keys.select(F.col("key").alias("variant")), "variant").select(
        F.col("key").alias("a"), F.col("variant").alias("b")
    )
    return subs.unionByName(ins).distinct()


def spelling_clusters(sales: DataFrame, min_length: int = MIN_FUZZY_LENGTH) -> DataFrame:
    """Clusters of names linked by equal spelling keys or, for keys of at
    least ``min_length`` characters, keys one edit apart, taken transitively.

    The graph is built over distinct keys (equal keys are one node), so names
    sharing a key never produce pairwise links.
    """
    names = name_keys(sales).where(F.length("key") > 0).checkpoint()
    linked = connected_components(_key_links(names, min_length)).withColumnRenamed("node", "key")
    members = names.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = members.groupBy("component").agg(
        F.min("item").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return (
        members.join(sizes.where(F.col("cluster_size") > 1), "component")
        .select("item", "cluster_id", "cluster_size", "sales")
    )


# DuckDB SQL stating the same results, used by the tests, over a view ``till_ledger``.
SAFE_FILE_NAME_SQL = r"""
SELECT DISTINCT item, regexp_replace(replace(item, ' ', '_'), '[^\p{L}\p{N}_.\-]', '', 'g') || '.csv' AS file_name
FROM till_ledger WHERE item IS NOT NULL AND contains(item, 'Btl')
"""

SIMPLE_FILE_NAME_SQL = """
SELECT DISTINCT item, replace(item, ' ', '_') || '.csv' AS file_name
FROM till_ledger WHERE item IS NOT NULL AND contains(item, 'Btl')
"""

FILE_NAME_COLLISIONS_SQL = f"""
WITH n AS ({SAFE_FILE_NAME_SQL}), s AS (SELECT file_name, count(*) AS items_sharing FROM n GROUP BY 1)
SELECT n.file_name, n.item, s.items_sharing FROM n JOIN s USING (file_name) WHERE s.items_sharing > 1
"""
