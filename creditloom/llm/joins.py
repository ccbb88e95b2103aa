"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from creditloom.frames import get_shuffle_partitions
from creditloom.storage.scratch import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    scratch_table,
)

# Hot keys are salted into buckets no larger than the average partition's row count divided by this factor.
PARTS_PER_PARTITION = 2


def skew_join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    salt_by: Column,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS // 10,
) -> DataFrame:
    """Left join `df` to `groups_df`, which has one row per non-null `join_key` with its row count in `group_size`.

    Uses a broadcast join for up to `max_broadcast_rows` groups. Otherwise, hot keys are salted with a hash
    of `salt_by` and their group rows are replicated for each salt value. Unmatched rows get nulls.
    """
    groups_df = scratch_table(groups_df)
    num_groups, total_rows = groups_df.agg(count("*"), F.sum("group_size")).first()
    if num_groups <= max_broadcast_rows:
        return df.join(broadcast(groups_df), join_key, "left")
    bucket_size = max(
        total_rows / (PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)), 1
    )
    num_buckets = ceil(col("group_size") / bucket_size)
    # Safe to broadcast: there are fewer hot keys than PARTS_PER_PARTITION times the number of shuffle partitions.
    hot_keys_df = groups_df.select(join_key, num_buckets.alias("_parts")).filter(
        "_parts > 1"
    )
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left").withColumn(
        "_part", pmod(xxhash64(salt_by), coalesce("_parts", lit(1)))
    )
    replicated_df = groups_df.withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_part"], "left").drop(
        "_part", "_parts"
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `excluded_docs`, using a null-safe anti join.

    The excluded IDs are counted first, so texts are shuffled only if there are too many IDs to broadcast.
    """
    excluded_ids_df = broadcast_if_small(scratch_table(excluded_docs.select("doc_id")))
    return docs.join(
        excluded_ids_df,
        docs["doc_id"].eqNullSafe(excluded_ids_df["doc_id"]),
        "left_anti",
    )
