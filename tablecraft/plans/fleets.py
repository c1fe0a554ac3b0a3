"""What owners of several vehicles list together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 0.05
LEAST_OWNERS = 2


def models_listed_together(rentals: DataFrame) -> DataFrame:
    """(models, size, owners, share): every set of models that at least 5% of all owners, and two of them, list completely.

    An owner counts once for a model, however many vehicles of it are listed, so the largest fleet is a
    list of different models. Owners with one model count among all owners.
    """
    model = F.concat_ws("|", "make", "model").alias("item")
    listed = rentals.where("make is not null and model is not null").select("owner_id", model).distinct()
    fleets = listed.groupBy("owner_id").agg(F.collect_list("item").alias("items")).drop("owner_id").persist()
    n = fleets.count()
    schema = "models string, size int, owners long, share double"
    if not n:
        return rentals.sparkSession.createDataFrame([], schema)
    # A little less than the least share, as a fraction may be rounded up; the exact test follows.
    support = min(1.0, max(LEAST_SHARE, LEAST_OWNERS / n) * (1 - 1e-9))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(fleets).freqItemsets
    enough = (F.col("freq") >= LEAST_OWNERS) & (F.col("freq") * round(1 / LEAST_SHARE) >= n)
    return sets.where((F.size("items") >= 2) & enough).select(
        F.array_join(F.array_sort("items"), " + ").alias("models"),
        F.size("items").alias("size"),
        F.col("freq").alias("owners"),
        (F.col("freq") / n).alias("share"),
    )
