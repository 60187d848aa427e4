"""Backtests that tune real-time scoring by replaying rating events against users' later likes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    log1p,
    try_divide,
)

from reelspark.config import (
    CANDIDATE_LIMIT,
    LIST_LENGTH,
    SEED,
    TEST_FRACTION,
    ScoringSettings,
)
from reelspark.functions.draws import uniform
from reelspark.functions.scores import is_like, fast_round
from reelspark.operators import realtime
from reelspark.operators.als import FactorModel
from reelspark.operators.evaluation import flag_best, explode_records
from reelspark.operators.histories import build_event_triggers
from reelspark.operators.joins import lookup
from reelspark.operators.ranking import top_k
from reelspark.operators.statistics import rating_counts
from reelspark.workspace import materialize

EVENT_KEYS = ["event_id", "uid"]
RANKER_FEATURES = (
    "sim",
    "has_evidence",
    "priority",
    "log_likes",
    "log_others",
    "has_prediction",
    "prediction",
    "log_ratings",
)


def build_scoring_grid(
    min_sims: Sequence[float] = (0.6, 0.7, 0.8),
    history_lengths: Sequence[int] = (5, 20),
    candidate_limits: Sequence[int] = (10, 20),
) -> list[ScoringSettings]:
    """Build scoring settings for every combination of the given values."""
    return [
        ScoringSettings(history_length=length, candidate_limit=limit, min_sim=min_sim)
        for min_sim in min_sims
        for length in history_lengths
        for limit in candidate_limits
    ]


def tune_scoring(
    events: DataFrame,
    ratings: DataFrame,
    neighbours: DataFrame,
    param_grid: Sequence[ScoringSettings],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute hit rate and MRR at ``k`` per setting, where a hit is a recommended movie the user liked later.

    The best setting has the highest mean reciprocal rank of the first hit. Events are replayed once,
    with the most permissive values in the grid; each setting is then applied as a filter on that evidence.
    """
    if not param_grid or any(settings.seen != "exclude" for settings in param_grid):
        raise ValueError(
            "grid needs one or more settings, all of which recommend unrated movies"
        )
    replay_settings = ScoringSettings(
        history_length=max(settings.history_length for settings in param_grid),
        candidate_limit=max(settings.candidate_limit for settings in param_grid),
        min_sim=min(settings.min_sim for settings in param_grid),
    )
    triggers, index, candidates = _replay_events(
        events, ratings, neighbours, replay_settings
    )
    # Skip events with no candidate that was liked later: they miss under every setting.
    eligible_candidates = candidates.join(
        candidates.filter("liked_later"), "event_id", "left_semi"
    )
    grid_records = [
        {
            "grid_index": grid_index,
            "min_sim": s.min_sim,
            "history_length": s.history_length,
            "candidate_limit": s.candidate_limit,
        }
        for grid_index, s in enumerate(param_grid, 1)
    ]
    evidence = (
        realtime.collect_evidence(eligible_candidates, triggers, index, EVENT_KEYS)
        .repartition("event_id")
        .select("*", explode_records(grid_records))
        .filter(
            "sim > min_sim AND history_pos <= history_length AND candidate_pos <= candidate_limit"
        )
    )
    ranking_keys = ["grid_index", "event_id"]
    hits = (
        realtime.rank_candidates(
            realtime.compute_priority_scores(evidence, [*ranking_keys, "liked_later"]),
            ranking_keys,
            k,
        )
        .filter("liked_later")
        .groupBy(ranking_keys)
        .agg(F.min("pos").alias("pos"))
        .groupBy("grid_index")
        .agg(
            count("*").alias("n_hits"), F.sum(1 / col("pos")).alias("reciprocal_ranks")
        )
    )
    settings = triggers.agg(count("*").alias("n_events")).select(
        explode_records(grid_records), "n_events"
    )
    metrics = {
        "hit_rate": try_divide("n_hits", "n_events"),
        "mrr": try_divide("reciprocal_ranks", "n_events"),
    }
    results = (
        settings.join(hits, "grid_index", "left")
        .fillna(0)
        .withColumns(metrics)
        .drop("reciprocal_ranks")
    )
    return flag_best(results, -fast_round("mrr", 12))


def build_candidate_features(
    events: DataFrame, ratings: DataFrame, neighbours: DataFrame, model: FactorModel
) -> DataFrame:
    """Return one row per event and candidate, with its ``RANKER_FEATURES`` and ``liked_later`` label."""
    settings = ScoringSettings()
    triggers, index, candidates = _replay_events(events, ratings, neighbours, settings)
    scores = realtime.compute_priority_scores(
        realtime.collect_evidence(candidates, triggers, index, EVENT_KEYS), EVENT_KEYS
    )
    features = model.predict(
        candidates, keep_unknown=True, movie_facts=rating_counts(ratings)
    )
    feature_exprs = {
        "has_evidence": col("score").isNotNull().cast("double"),
        "priority": col("score"),
        "log_likes": log1p("n_pos"),
        "log_others": log1p("n_neg"),
        "has_prediction": col("prediction").isNotNull().cast("double"),
        "log_ratings": log1p("n_ratings"),
    }
    features = (
        features.join(scores, [*EVENT_KEYS, "mid"], "left")
        .withColumns(feature_exprs)
        .fillna(0.0, RANKER_FEATURES)
    )
    return features.select(*EVENT_KEYS, "mid", *RANKER_FEATURES, "liked_later")


@dataclass(frozen=True)
class Ranker:
    """A logistic regression model of the probability that a user later likes a candidate."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "Ranker":
        """Fit on :func:`build_candidate_features` output. Falls back to the fixed priority if a class is missing."""
        if features.select("liked_later").distinct().count() < 2:
            return cls(
                0.0, {name: float(name == "priority") for name in RANKER_FEATURES}
            )
        examples = features.select(
            array_to_vector(array(*RANKER_FEATURES)).alias("features"),
            col("liked_later").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(examples)
        return cls(
            model.intercept,
            dict(zip(RANKER_FEATURES, model.coefficients.toArray().tolist())),
        )

    def chance(self) -> Column:
        """Return the predicted probability, computed from a row's ``RANKER_FEATURES``."""
        log_odds = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def rank(self, features: DataFrame) -> DataFrame:
        """Add each candidate's probability (``chance``), learned rank (``pos``) and priority rank (``fixed_pos``)."""
        fixed_order = [desc("has_evidence"), fast_round("priority").desc(), "mid"]
        # Compute the probability before the shuffle so that its input columns can be pruned.
        ranked = top_k(
            features.withColumn("chance", self.chance()),
            ["event_id"],
            fixed_order,
            CANDIDATE_LIMIT,
            "fixed_pos",
        )
        return top_k(ranked, ["event_id"], [desc("chance"), "mid"], CANDIDATE_LIMIT)


def train_ranker(
    features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[Ranker, DataFrame]:
    """Fit a ranker on a training split of users and rank all candidates. ``held_out`` flags the test users."""
    features = materialize(
        features.withColumn("held_out", uniform("uid", seed=seed) < test_fraction)
    )
    ranker = Ranker.fit(features.filter(~col("held_out")))
    return ranker, ranker.rank(features).select(
        *EVENT_KEYS, "mid", "pos", "fixed_pos", "chance", "liked_later", "held_out"
    )


def ranker_quality(ranked: DataFrame) -> DataFrame:
    """Compute the mean reciprocal rank of held-out users' later likes under the learned and fixed rankings."""
    likes = ranked.filter("held_out AND liked_later").withColumnsRenamed(
        {"pos": "learned", "fixed_pos": "fixed"}
    )
    return (
        likes.unpivot([], ["learned", "fixed"], "method", "pos")
        .groupBy("method")
        .agg(count("*").alias("n_likes"), avg(1 / col("pos")).alias("mrr"))
    )


def _replay_events(
    events: DataFrame,
    ratings: DataFrame,
    neighbours: DataFrame,
    settings: ScoringSettings,
) -> tuple[DataFrame, realtime.NeighbourIndex, DataFrame]:
    """Return the event triggers, the neighbour index and the candidates labelled with ``liked_later``."""
    all_ratings = realtime.union_events_and_ratings(events, ratings)
    triggers = materialize(
        build_event_triggers(
            events, all_ratings.filter("stored"), settings.history_length
        )
    )
    index = realtime.NeighbourIndex.of(neighbours, settings.min_sim)
    candidates = realtime.candidates(triggers, index, all_ratings, settings, EVENT_KEYS)
    candidates = candidates.select(
        *EVENT_KEYS, "mid", "sim", "candidate_pos", "moment.ts"
    )
    likes = (
        events.filter(is_like())
        .groupBy("uid", "mid")
        .agg(F.max("ts").alias("last_liked"))
    )
    liked_later = coalesce(col("last_liked") > col("ts"), lit(False))
    labelled = lookup(candidates, likes, ["uid", "mid"], "left").withColumn(
        "liked_later", liked_later
    )
    return triggers, index, materialize(labelled.drop("last_liked", "ts"))
