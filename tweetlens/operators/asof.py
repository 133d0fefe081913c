"""As-of join: each event with the last version of its key that was valid at the event's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.operators.sequences import epoch_micros

#: Sorts before every time, for versions valid from the beginning.
BEGINNING = -(2 ** 62)


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str, order: list[str],
          bucket_micros: int = 86_400_000_000) -> DataFrame:
    """All rows and columns of ``events`` plus ``version``, a struct of the matching row of ``versions`` or null.

    The match has the same ``key`` and the greatest ``valid_from`` not after the event's time ``at``; of
    several, the greatest in ``order`` (null is least). A null ``valid_from`` means from the beginning. Events
    without a time only match such versions, and those with a null key match none. No event is lost or doubled.

    Events and versions are sorted together by time, but one key's rows never all go to one task: they
    are split into buckets of time. What a bucket's first events need from earlier buckets, the last version there, is
    carried over in a table of one row per key and bucket that has versions."""
    def placed(rows: DataFrame, time: str, name: str, value: Column, rank: int) -> DataFrame:
        micros = F.coalesce(epoch_micros(F.col(time)), F.lit(BEGINNING))
        return (rows.select(F.col(key).alias("_key"), micros.alias("_time"), F.lit(rank).alias("_rank"), value.alias(name),
                            *([F.struct(*order).alias("_order")] if name == "_version" else []))
                .withColumn("_bucket", F.when(F.col("_time") > BEGINNING, F.floor(F.col("_time") / bucket_micros)).otherwise(BEGINNING)))

    known = placed(versions.where(F.col(key).isNotNull()), valid_from, "_version", F.struct(*versions.columns), 1)
    asked = placed(events, at, "_event", F.struct(*events.columns), 2)

    last = known.groupBy("_key", "_bucket").agg(F.max(F.struct("_time", "_order", "_version")).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = (asked.select("_key", "_bucket", F.lit(True).alias("_asked")).distinct()
               .unionByName(last.select("_key", "_bucket", F.col("_last._version").alias("_version")), allowMissingColumns=True)
               .withColumn("_version", F.last("_version", ignorenulls=True).over(earlier)).where("_asked")
               .select("_key", "_bucket", F.lit(BEGINNING).alias("_time"), F.lit(0).alias("_rank"), "_version"))

    so_far = Window.partitionBy("_key", "_bucket").orderBy("_time", "_rank", "_order").rowsBetween(Window.unboundedPreceding, 0)
    return (known.unionByName(carried, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
            .withColumn("version", F.last("_version", ignorenulls=True).over(so_far))
            .where("_rank = 2").select("_event.*", "version"))
