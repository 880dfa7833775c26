"""Recommend unwatched assets to each viewer based on popularity and sport affinity.

An asset's score is its viewer count times the user's lift (relative affinity) for its sport, so
the order within a sport is the same for all users. Assets are therefore ranked by popularity, with
one ranking (`shelf`) per sport and one for the whole catalogue, and only the top of each ranking a
user has watched from is scored. The result is identical to scoring every asset for every user.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join, union_all
from martwright.operators.numbering import number_rows
from martwright.operators.ranking import top_per_group
from martwright.plans.viewing.models import DEFAULT_CUTOFF
from martwright.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
# Smooth each viewer's affinity with this many pseudo-views that follow the overall sport mix.
AFFINITY_PRIOR = 2.0

_WHOLE_CATALOGUE = -1
_RANKS_PER_CHUNK = 1000


def recommend(
    transactions: DataFrame, cutoff: date = DEFAULT_CUTOFF, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each viewer's top `k` unwatched assets, based on transactions before `cutoff`.

    `transactions` must include a `sport_pk` column.
    """
    history = materialize(
        transactions.filter(F.col("streaming_date") < cutoff)
        .selectExpr("user_id", "asset_id", "sport_pk AS shelf")
        .dropna()
        .distinct()
    )
    history_by_ranking = history.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_WHOLE_CATALOGUE)))
    )
    popularity = history_by_ranking.groupBy("shelf", "asset_id").agg(
        F.count("*").alias("viewers")
    )
    rankings = number_rows(
        popularity, ["shelf", F.desc("viewers"), "asset_id"], "slot"
    ).rows

    watched = history.select("user_id", "asset_id", F.lit(True).alias("is_watched"))
    unwatched = (
        union_all(
            [
                _score_candidates(
                    _get_candidate_ranges(history_by_ranking, rankings, k), rankings
                ),
                watched,
            ]
        )
        .groupBy("user_id", "asset_id")
        .agg(F.max("score").alias("score"), F.count("is_watched").alias("watches"))
        .filter("watches = 0")
    )
    top_k = top_per_group(
        unwatched, ["user_id"], [F.desc("score"), "asset_id"], k, "rec_rank"
    )
    return top_k.select("user_id", "rec_rank", "asset_id")


def _get_candidate_ranges(
    history_by_ranking: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return the `lift` and candidate range for each user and ranking they have watched from.

    The ranking spans positions `first` to `end`. The candidate range stops at `slot`, which allows
    for `k` assets in addition to all those the user has already watched.
    """
    ranking_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("end"),
        F.sum("viewers").alias("watches"),
    )
    total_watches = ranking_stats.agg(F.max("watches")).scalar()
    is_sport = F.col("shelf") != _WHOLE_CATALOGUE
    affinity = F.when(
        is_sport, F.col("count") / F.col("watches") * total_watches
    ).otherwise(0.0)
    watch_counts = history_by_ranking.groupBy("user_id", "shelf").count()
    return lookup_join(
        watch_counts, ranking_stats, ["shelf"], spread_by="user_id"
    ).select(
        "user_id",
        (AFFINITY_PRIOR + affinity).alias("lift"),
        "first",
        "end",
        F.expr(f"first + count + {k - 1} AS slot"),
    )


def _score_candidates(candidate_ranges: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the assets in each user's candidate ranges, pruning any that cannot reach the top k."""

    def add_scores(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, rankings.drop("shelf"), ["slot"], spread_by="user_id")
        return joined.withColumn("score", F.col("lift") * F.col("viewers"))

    # A range that fits within its ranking has at least k unwatched assets scoring no lower than
    # its last asset, so that score is a lower bound for the user's top k.
    score_threshold = F.max(F.expr("if(slot <= end, score, NULL)")).over(
        Window.partitionBy("user_id")
    )
    bounded_ranges = add_scores(candidate_ranges).select(
        "user_id",
        "lift",
        "first",
        F.least("slot", "end").alias("last"),
        score_threshold.alias("floor"),
    )
    # Explode in two steps to avoid a huge array for users who have watched nearly everything.
    chunk_starts = f"explode(sequence(first, last, {_RANKS_PER_CHUNK}))"
    chunk_ranks = (
        f"explode(sequence(first, least(first + {_RANKS_PER_CHUNK - 1}, last)))"
    )
    exploded = bounded_ranges.withColumn("first", F.expr(chunk_starts)).withColumn(
        "slot", F.expr(chunk_ranks)
    )
    candidates = add_scores(exploded).filter("floor IS NULL OR score >= floor")
    return candidates.select("user_id", "asset_id", "score")
