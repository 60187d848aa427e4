"""Real-time scoring: rank recommendations based on the movie a user has just rated.

The *candidates* are the trigger movie's nearest neighbours that the user has not rated. A recent
rating is *evidence* for a candidate if the two movies are similar enough. A candidate's priority is

    mean(similarity * rating) + log10(max(likes, 1)) - log10(max(other ratings, 1))

over its evidence. Every step is a join over a batch of triggers, each identified by ``keys``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    arrays_zip,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    get,
    greatest,
    isnan,
    least,
    lit,
    log10,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from reelspark.config import (
    CANDIDATE_LIMIT,
    EVIDENCE_MIN_SIM,
    HISTORY_LENGTH,
    LIKE_THRESHOLD,
    ScoringSettings,
)
from reelspark.functions.lists import binary_search, sort_array_by
from reelspark.functions.scores import has_finite_score, fast_round
from reelspark.operators import histories, joins
from reelspark.operators.als import FactorModel
from reelspark.operators.joins import (
    JoinGrid,
    WideTable,
    broadcast_if_small,
    lookup,
    build_key_filter,
)
from reelspark.operators.neighbours import to_sorted_arrays
from reelspark.operators.ranking import top_k
from reelspark.workspace import materialize, materialize_measured

# List length above which it is worth pruning lists instead of processing them in full.
LONG_LIST = 256
# Spark compiles a linear array scan but interprets a binary search, which is only faster above this length.
SCANNED_LIST = 2_048
# Lists are filtered within the trigger's row if they are short on average and none exceeds this length.
CARRIED_LIST = 4_096
# Maximum number of ratings per user to collect into a single row.
GATHERED_RATINGS = 1_024
# Total entry count above which a stream fetches only the lists that each batch needs.
MANY_ENTRIES = 1_000_000
# Maximum number of strong entries to copy from stored lists, and the approximate number shuffled per chunk.
WAVE_ENTRIES = 1 << 27
# Size in bytes of a movie id plus its similarity or rating.
ENTRY_BYTES = 16


@dataclass(frozen=True)
class NeighbourIndex:
    """Similarity lists, sorted once and stored on disk for repeated joins.

    ``lists`` holds each full list as ``sim_mids`` and ``sims``, most similar first. ``strong`` holds the entries that
    qualify as evidence as ``strong_mids`` and ``strong_sims``, sorted by id. The ``n_lists`` lists have ``n_entries``
    entries in total, of which ``n_strong`` are strong, with at most ``longest_strong`` in any list. If there are too
    many strong entries to shuffle at once, ``strong_parts`` holds the rows of ``strong`` split into chunks.
    """

    lists: DataFrame
    strong: DataFrame
    longest: int
    probed: bool
    n_lists: int
    n_strong: int
    n_entries: int
    longest_strong: int
    strong_parts: Sequence[DataFrame] = ()

    @classmethod
    def of(
        cls,
        neighbours: DataFrame,
        min_sim: float = EVIDENCE_MIN_SIM,
        for_stream: bool = False,
        lasting: bool = False,
    ) -> "NeighbourIndex":
        """Build an index with entries above ``min_sim`` as strong. Set ``for_stream`` if each join needs few lists.

        Set ``lasting`` if ``neighbours`` is a scan of files that outlive the index. Long, already sorted lists
        are then read in place, and only their strong entries are copied, unless those exceed ``WAVE_ENTRIES``.
        """
        list_cols = {"sim_mids": col("recs.mid"), "sims": col("recs.score")}
        strong_cols = {
            "strong_mids": col("strong.mid"),
            "strong_sims": col("strong.score"),
        }
        strong = F.filter("recs", lambda entry: entry.score > min_sim)

        def with_strong_entries(lists: DataFrame) -> DataFrame:
            lists = lists.withColumns(
                {"strong": sort_array(strong), "size": F.size("recs")}
            )
            return lists.withColumns(strong_cols).drop("strong")

        metrics = _sizes_if_long_and_sorted(neighbours, strong) if lasting else None
        read_in_place, lists, chunks = (
            metrics is not None,
            with_strong_entries(neighbours),
            [],
        )
        if read_in_place and metrics["n_strong"] > WAVE_ENTRIES:
            chunks = _split_scan_by_file(
                neighbours, math.ceil(metrics["n_strong"] / WAVE_ENTRIES)
            )
        else:
            lists = (
                lists.drop("recs") if read_in_place else to_sorted_arrays(lists)
            ).sortWithinPartitions("mid")
            lists, metrics = materialize_measured(
                lists, **_sizes(col("size"), F.size("strong_sims"))
            )
        sizes = {name: value or 0 for name, value in metrics.items()}
        return cls(
            lists=(
                neighbours.withColumns(list_cols) if read_in_place else lists
            ).select("mid", *list_cols),
            strong=lists.select("mid", *strong_cols),
            strong_parts=[
                with_strong_entries(chunk).select("mid", *strong_cols)
                for chunk in chunks
            ],
            probed=for_stream and sizes["n_entries"] > MANY_ENTRIES,
            **sizes,
        )

    @cached_property
    def holds_sets(self) -> bool:
        """Whether each movie has one correctly sorted list of distinct ids, as array set operations require."""
        size = F.size("sims")
        has_distinct_ids = F.size(array_except("sim_mids", array(lit(None)))) == size
        n_invalid = count_if((size > 0) & ~(has_distinct_ids & _is_ordered()))
        return tuple(self.lists.agg(n_invalid, count_distinct("mid")).first()) == (
            0,
            self.n_lists,
        )

    def join(self, rows: DataFrame, on: str, depth: Column | None = None) -> DataFrame:
        """Join ``rows`` to the list of the movie in column ``on``, or at least its first ``depth`` entries."""
        rows, lists = self._with_needed_lists(rows, self.lists, on)
        if (
            depth is not None
            and self.probed
            and self.n_entries > LONG_LIST * self.n_lists
        ):
            # Truncate each list to the maximum requested depth so that unused entries are not shuffled.
            depths, metrics = materialize_measured(
                rows.groupBy(on).agg(F.max(depth).alias("_depth")), n=count("*")
            )
            truncated_cols = [
                F.slice(name, lit(1), col("_depth")).alias(name)
                for name in ("sim_mids", "sims")
            ]
            lists = lookup(lists, broadcast_if_small(depths, metrics["n"]), on).select(
                on, *truncated_cols
            )
        return lookup(rows, lists, on)

    def waves(self, rows: DataFrame) -> Iterator[tuple[DataFrame, "NeighbourIndex"]]:
        """For each chunk in ``strong_parts``, yield the matching candidate ``rows`` and an index of that chunk."""
        rows = materialize(rows)
        n_strong = self.n_strong // len(self.strong_parts)
        for chunk in self.strong_parts:
            matched = lookup(rows, chunk.select("mid"), "mid", "left_semi")
            yield matched, replace(
                self, strong=chunk, n_strong=n_strong, strong_parts=()
            )

    def join_with_histories(
        self, rows: DataFrame, triggers: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join candidate ``rows`` to their trigger's ``history`` and to the strong entries of their ``mid``."""
        rows, lists = self._with_needed_lists(rows, self.strong, "mid")
        trigger_histories = triggers.select(*keys, "history")
        n_bytes = ENTRY_BYTES * (self.n_lists + self.n_strong)
        if n_bytes > joins.SMALL_BYTES:
            n_triggers = triggers.count()
            history_table = WideTable(
                trigger_histories.dropna(subset=keys),
                keys,
                n_triggers,
                n_triggers * HISTORY_LENGTH * ENTRY_BYTES,
            )
            neighbour_table = WideTable(lists, ["mid"], self.n_lists, n_bytes)
            if grid := JoinGrid.if_cheaper(
                n_triggers * CANDIDATE_LIMIT, history_table, neighbour_table
            ):
                return grid.lookup(rows)
        return lookup(rows.join(trigger_histories, list(keys)), lists, "mid")

    def _with_needed_lists(
        self, rows: DataFrame, lists: DataFrame, on: str
    ) -> tuple[DataFrame, DataFrame]:
        lists = lists.withColumnRenamed("mid", on)
        if self.probed:
            # Filter to the batch's join keys to avoid shuffling every list for every batch.
            rows = materialize(rows)
            lists = build_key_filter(rows, on)(lists)
        return rows, lists


def get_trigger_neighbours(
    triggers: DataFrame, index: NeighbourIndex, depth: Column | None = None
) -> DataFrame:
    """Return one row per trigger and neighbour ``mid`` with its ``sim``, optionally only the first ``depth``."""
    joined = index.join(triggers, "trigger_mid")
    neighbour_mids = (
        col("sim_mids") if depth is None else F.slice("sim_mids", lit(1), depth)
    )
    entries = joined.select(
        *triggers.columns, "sims", posexplode(neighbour_mids).alias("_at", "mid")
    )
    return entries.select(*triggers.columns, "mid", get("sims", "_at").alias("sim"))


def flag_seen(
    neighbours: DataFrame, ratings: DataFrame, one_per_user: bool = False
) -> DataFrame:
    """Add ``seen``: whether the user has rated ``mid``, as of the trigger's ``moment`` if it has one.

    With one trigger per user the join key is not skewed, so the join can reuse the deduplication shuffle.
    """
    if "moment" in neighbours.columns:
        rated = histories.get_first_ratings(ratings).select(
            "uid", "mid", histories.moment().alias("_rated")
        )
        seen = coalesce(col("_rated") <= col("moment"), lit(False))
    else:
        rated = histories.get_rated_pairs(ratings).withColumn("_rated", lit(True))
        seen = col("_rated").isNotNull()
    join = DataFrame.join if one_per_user else lookup
    return (
        join(neighbours, rated, ["uid", "mid"], "left")
        .withColumn("seen", seen)
        .drop("_rated")
    )


def candidates(
    triggers: DataFrame,
    index: NeighbourIndex,
    ratings: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
    keys: Sequence[str] = ("uid",),
) -> DataFrame:
    """Return each trigger's most similar eligible neighbours, ranked in ``candidate_pos``.

    ``ratings`` is read several times, so pass a scan or a materialized table.
    """
    triggers = triggers.drop("history")

    def select_top(eligible: DataFrame) -> DataFrame:
        return top_k(
            eligible,
            keys,
            [desc("sim"), "mid"],
            settings.candidate_limit,
            "candidate_pos",
        )

    # Collecting a user's ratings into one row is not worth the cost for a single trigger.
    if (
        list(keys) == ["uid"]
        or index.longest > CARRIED_LIST
        or index.n_entries > LONG_LIST * index.n_lists
    ):
        return select_top(
            _filter_eligible_by_join(triggers, ratings, index, settings, keys)
        )
    join_users = _find_users_requiring_join(ratings)
    join_inputs, in_row_inputs = (
        [lookup(df, join_users, "uid", how) for df in (triggers, ratings)]
        for how in ("semi", "anti")
    )
    eligible_by_join = _filter_eligible_by_join(*join_inputs, index, settings, keys)
    eligible_in_row = _filter_eligible_in_row(*in_row_inputs, index, settings, keys)
    # Rank before the union when rows are already partitioned by user, to avoid another shuffle.
    return (
        select_top(eligible_by_join).unionByName(select_top(eligible_in_row))
        if "uid" in keys
        else select_top(eligible_by_join.unionByName(eligible_in_row))
    )


def select_user_candidates(
    users: DataFrame,
    index: NeighbourIndex,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return the ``uid`` and ``mid`` of the :func:`candidates`, given one trigger per user with a ``seen`` array.

    Candidates are selected within the trigger's row, which avoids shuffling individual ratings or neighbours.
    """
    triggers = users.select("uid", "trigger_mid", "seen")
    limit = settings.candidate_limit
    if not index.holds_sets:
        rated = triggers.select("uid", explode("seen").alias("mid"))
        return candidates(triggers.drop("seen"), index, rated, settings).select(
            "uid", "mid"
        )
    if settings.seen == "only":
        depth = None
        eligible = array_intersect("sim_mids", "seen")
    else:
        depth = F.size("seen") + limit
        eligible = array_except(F.slice("sim_mids", lit(1), depth), "seen")
    candidate_mid = explode_outer(F.slice(eligible, 1, limit)).alias("mid")
    return (
        index.join(triggers, "trigger_mid", depth)
        .select("uid", candidate_mid)
        .filter("mid IS NOT NULL")
    )


def collect_evidence(
    candidate_rows: DataFrame,
    triggers: DataFrame,
    index: NeighbourIndex,
    keys: Sequence[str] = ("uid",),
) -> DataFrame:
    """Return one row per candidate and history rating whose movie is a strong entry of the candidate's list.

    The history is matched against the list within the candidate's row, so only matches are shuffled.
    """
    projected = candidate_rows.drop("sim", "trigger_mid")
    if index.strong_parts:
        # Materialize each chunk so that its shuffle files are released before the next one starts.
        chunk_results = [
            materialize(collect_evidence(rows, triggers, chunk_index, keys))
            for rows, chunk_index in index.waves(projected)
        ]
        return reduce(DataFrame.union, chunk_results)
    joined = index.join_with_histories(projected, triggers, keys)
    if index.longest_strong > SCANNED_LIST:
        # Binary search long lists up front, so they can be dropped before the history is exploded.
        def find_similarity(rating: Column) -> Column:
            return get(
                "strong_sims",
                binary_search("strong_mids", rating.mid, index.longest_strong),
            )

        joined = joined.withColumn("_sims", transform("history", find_similarity))
        sim = get("_sims", "_at")
    else:
        sim = get(
            "strong_sims",
            (array_position("strong_mids", col("_rating.mid")) - 1).cast("int"),
        )
    exploded = joined.select("*", posexplode("history").alias("_at", "_rating"))
    evidence = exploded.select(
        *projected.columns,
        (col("_at") + 1).alias("history_pos"),
        col("_rating.mid").alias("rated_mid"),
        col("_rating.score").alias("rating"),
        sim.alias("sim"),
    ).filter(col("sim").isNotNull())
    return evidence.withColumns(
        {
            "weighted": col("sim") * col("rating"),
            "liked": col("rating") > LIKE_THRESHOLD,
        }
    )


def compute_priority_scores(
    evidence: DataFrame, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Aggregate evidence per candidate into ``n_pos`` likes, ``n_neg`` other ratings and a priority ``score``."""
    aggregated = evidence.groupBy(*keys, "mid").agg(
        count_if("liked").alias("n_pos"),
        count_if(~col("liked")).alias("n_neg"),
        avg("weighted").alias("score"),
    )
    boost, penalty = (log10(greatest(name, lit(1))) for name in ("n_pos", "n_neg"))
    return aggregated.withColumn("score", col("score") + boost - penalty)


def rank_candidates(
    scores: DataFrame, keys: Sequence[str] = ("uid",), limit: int = CANDIDATE_LIMIT
) -> DataFrame:
    """Rank each trigger's top candidates in ``pos`` by descending ``score``, breaking ties by lower id."""
    return top_k(scores, keys, [fast_round("score").desc(), "mid"], limit)


def score_triggers(
    triggers: DataFrame,
    index: NeighbourIndex,
    ratings: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
    keys: Sequence[str] = ("uid",),
) -> DataFrame:
    """Return ranked recommendations per trigger, using ``ratings`` to determine what the user has seen."""
    evidence = collect_evidence(
        candidates(triggers, index, ratings, settings, keys), triggers, index, keys
    )
    return _score_and_rank(evidence, settings, keys)


def score_users(
    users: DataFrame,
    index: NeighbourIndex,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Like :func:`score_triggers`, but for one trigger per user with a ``seen`` array of movie ids."""
    return _score_and_rank(
        collect_evidence(select_user_candidates(users, index, settings), users, index),
        settings,
        ["uid"],
    )


def collect_current_evidence(
    ratings: DataFrame,
    neighbours: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return the evidence rows that :func:`build_current_recs` computes its scores from."""
    index = NeighbourIndex.of(neighbours, settings.min_sim)
    triggers = _materialize_latest_triggers(ratings, settings)
    return collect_evidence(
        select_user_candidates(triggers, index, settings), triggers, index
    )


def build_current_recs(
    ratings: DataFrame,
    neighbours: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Build recommendations for every user, with their latest stored rating as the trigger."""
    index = NeighbourIndex.of(neighbours, settings.min_sim)
    triggers = _materialize_latest_triggers(ratings, settings)
    return score_users(triggers, index, settings)


def event_recs(
    events: DataFrame,
    ratings: DataFrame,
    neighbours: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Compute point-in-time recommendations for each event, from the user's ratings as of that event."""
    all_ratings = union_events_and_ratings(events, ratings)
    triggers = materialize(
        histories.build_event_triggers(
            events, all_ratings.filter("stored"), settings.history_length
        )
    )
    index = NeighbourIndex.of(neighbours, settings.min_sim)
    recs = score_triggers(triggers, index, all_ratings, settings, ["event_id", "uid"])
    return recs.select("event_id", "mid", "uid", "pos", "score")


def union_events_and_ratings(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union events with their users' ratings, flagging the latter as ``stored`` and keeping only finite scores."""
    columns = ["uid", *histories.RATING_SORT_COLUMNS]
    stored = _filter_to_event_users(events, ratings).select(
        *columns, lit(True).alias("stored")
    )
    return materialize(
        stored.union(events.select(*columns, lit(False))).filter(has_finite_score())
    )


def get_event_neighbours(events: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return all stored neighbours of each event's movie. Movies without a list produce no rows."""
    return get_trigger_neighbours(
        _events_to_triggers(events), NeighbourIndex.of(neighbours)
    ).drop("trigger_mid")


def get_event_candidates(
    events: DataFrame, neighbours: DataFrame, ratings: DataFrame, seen: bool
) -> DataFrame:
    """Filter :func:`get_event_neighbours` by ``seen``: whether the user has any row for the movie in ``ratings``."""
    triggers = _events_to_triggers(events)
    index = NeighbourIndex.of(neighbours)
    user_ratings = _filter_to_event_users(events, ratings)
    seen_only_settings = ScoringSettings(seen="only")
    event_neighbours = (
        _get_pruned_neighbours(triggers, index, user_ratings, seen_only_settings)
        if seen
        else get_trigger_neighbours(triggers, index)
    )
    return (
        flag_seen(event_neighbours, user_ratings)
        .filter(col("seen") == seen)
        .drop("seen", "trigger_mid")
    )


def top_candidates(
    events: DataFrame,
    neighbours: DataFrame,
    ratings: DataFrame,
    n: int = CANDIDATE_LIMIT,
) -> DataFrame:
    """Return, per event, the ``n`` most similar movies the user has not rated and the top ``n`` they have rated."""
    triggers = _events_to_triggers(events)
    index = NeighbourIndex.of(neighbours)
    rated_pairs = materialize(
        histories.get_rated_pairs(_filter_to_event_users(events, ratings))
    )

    def select_top(seen: bool) -> DataFrame:
        settings = ScoringSettings(
            candidate_limit=n, seen="only" if seen else "exclude"
        )
        candidate_rows = candidates(
            triggers, index, rated_pairs, settings, ["event_id"]
        ).withColumnRenamed("candidate_pos", "pos")
        return candidate_rows.select(
            "event_id", lit(seen).alias("seen"), "pos", "uid", "mid", "sim"
        )

    return select_top(seen=False).union(select_top(seen=True))


def rerank_candidates(
    events: DataFrame, ratings: DataFrame, neighbours: DataFrame, model: FactorModel
) -> DataFrame:
    """Rank the candidates of each user's latest event by the model's prediction instead of by evidence."""
    triggers = materialize(
        events.groupBy("uid").agg(
            F.max(struct("ts", "mid"))["mid"].alias("trigger_mid")
        )
    )
    user_ratings = lookup(ratings, triggers.select("uid"), "uid", "left_semi")
    rated = materialize(
        user_ratings.select("uid", "mid").union(events.select("uid", "mid"))
    )
    candidate_rows = materialize(
        candidates(triggers, NeighbourIndex.of(neighbours), rated)
    )
    predictions = model.predict(candidate_rows, keep_unknown=True)
    ranked = top_k(
        predictions,
        ["uid"],
        [desc_nulls_last("prediction"), "candidate_pos"],
        CANDIDATE_LIMIT,
    )
    return ranked.select("uid", "mid", "pos", "trigger_mid", "sim", "prediction")


def _score_and_rank(
    evidence: DataFrame, settings: ScoringSettings, keys: Sequence[str]
) -> DataFrame:
    """Aggregate and rank with a single shuffle, which is safe because the evidence per trigger is bounded."""
    return rank_candidates(
        compute_priority_scores(evidence.repartition(*keys), keys),
        keys,
        settings.candidate_limit,
    )


def _sizes(size: Column, n_strong: Column) -> dict[str, Column]:
    """Return aggregates for the :class:`NeighbourIndex` size metrics, from each list's total and strong counts."""
    return {
        "longest": F.max(size),
        "n_lists": count("*"),
        "n_strong": F.sum(n_strong),
        "n_entries": F.sum(size),
        "longest_strong": F.max(n_strong),
    }


def _sizes_if_long_and_sorted(
    neighbours: DataFrame, strong: Column
) -> dict[str, int] | None:
    """Compute :func:`_sizes` if lists are long on average and all in :func:`to_sorted_arrays` order, else None."""
    if (neighbours.agg(avg(F.size("recs.mid"))).first()[0] or 0) <= LONG_LIST:
        return None
    is_sorted = sort_array_by("recs", lambda entry: -entry.score).eqNullSafe(
        col("recs")
    )
    list_stats = neighbours.select(is_sorted, F.size("recs"), F.size(strong)).toDF(
        "is_sorted", "size", "n_strong"
    )
    size_aggs = _sizes(col("size"), col("n_strong"))
    all_sorted, *size_values = list_stats.agg(
        bool_and("is_sorted"), *size_aggs.values()
    ).first()
    return dict(zip(size_aggs, size_values)) if all_sorted else None


def _split_scan_by_file(scan: DataFrame, n_chunks: int) -> list[DataFrame]:
    """Split ``scan`` into at most ``n_chunks`` scans over disjoint files, so each file is read only once."""
    file_path = col("_metadata.file_path")
    paths = sorted(row[0] for row in scan.select(file_path).distinct().collect())
    return [
        scan.filter(file_path.isin(paths[offset::n_chunks]))
        for offset in range(min(n_chunks, len(paths)))
    ]


def _is_ordered() -> Column:
    """Check that ``sims`` has no leading null or trailing NaN, since both sort to the wrong end of the list."""
    return get("sims", 0).isNotNull() & ~isnan(try_element_at("sims", lit(-1)))


def _find_users_requiring_join(ratings: DataFrame) -> DataFrame:
    """Return users with too many ratings to collect into one row, or with a null id, which only a join can match."""
    has_null_id = bool_or(col("uid").isNull() | col("mid").isNull())
    users = ratings.groupBy("uid").agg(
        ((count("*") > GATHERED_RATINGS) | has_null_id).alias("unwieldy")
    )
    users, metrics = materialize_measured(
        users.filter("unwieldy").select("uid"), n_users=count("*")
    )
    return broadcast_if_small(users, metrics["n_users"])


def _filter_eligible_by_join(
    triggers: DataFrame,
    ratings: DataFrame,
    index: NeighbourIndex,
    settings: ScoringSettings,
    keys: Sequence[str],
) -> DataFrame:
    """Find eligible neighbours with a shuffle join to ratings, which spreads even heavy users across all tasks."""
    flagged = flag_seen(
        _get_pruned_neighbours(triggers, index, ratings, settings),
        ratings,
        list(keys) == ["uid"],
    )
    return flagged.filter(col("seen") == (settings.seen == "only")).drop("seen")


def _filter_eligible_in_row(
    triggers: DataFrame,
    ratings: DataFrame,
    index: NeighbourIndex,
    settings: ScoringSettings,
    keys: Sequence[str],
) -> DataFrame:
    """Filter each trigger's list against the user's ratings within one row, to avoid shuffling each neighbour."""
    has_moment = "moment" in triggers.columns
    ratings_by_user = ratings.repartition("uid").groupBy("uid")
    if has_moment:
        rated = ratings_by_user.agg(
            sort_array(collect_list(histories.moment())).alias("_moments")
        )
        rated = rated.withColumn("_rated", col("_moments.mid"))
    else:
        rated = ratings_by_user.agg(collect_list("mid").alias("_rated"))

    def is_eligible(entry: Column) -> Column:
        first_idx = array_position("_rated", entry.sim_mids).cast("int") - 1
        seen = (
            get("_moments", first_idx) <= col("moment")
            if has_moment
            else first_idx >= 0
        )
        return coalesce(seen, lit(False)) == (settings.seen == "only")

    # Only truncate correctly sorted lists here; the ranking step limits the rest.
    depth = when(_is_ordered(), settings.candidate_limit).otherwise(index.longest)
    eligible = F.slice(
        F.filter(arrays_zip("sim_mids", "sims"), is_eligible), lit(1), depth
    ).alias("_eligible")
    join = DataFrame.join if "uid" in keys else lookup
    joined = join(index.join(triggers, "trigger_mid"), rated, "uid", "left").select(
        *triggers.columns, eligible
    )
    # Use explode_outer so that Spark does not evaluate each array a second time to check whether it is empty.
    entries = joined.select(
        *triggers.columns, explode_outer("_eligible").alias("_entry")
    ).filter("_entry IS NOT NULL")
    return entries.select(
        *triggers.columns,
        col("_entry.sim_mids").alias("mid"),
        col("_entry.sims").alias("sim"),
    )


def _get_pruned_neighbours(
    triggers: DataFrame,
    index: NeighbourIndex,
    ratings: DataFrame,
    settings: ScoringSettings,
) -> DataFrame:
    """Like :func:`get_trigger_neighbours`, but prune long lists to roughly the user's rating count."""
    if index.longest <= LONG_LIST:
        return get_trigger_neighbours(triggers, index)
    rating_counts = ratings.groupBy("uid").agg(
        least(count("*"), lit(index.longest)).cast("int").alias("_n_rated")
    )
    triggers_with_counts = lookup(triggers, rating_counts, "uid", "left").fillna(
        {"_n_rated": 0}
    )
    n_rated = col("_n_rated")
    if settings.seen == "exclude":
        # A user with n ratings can exclude at most n neighbours, so the rest of the list is not needed.
        return get_trigger_neighbours(
            triggers_with_counts, index, n_rated + settings.candidate_limit
        ).drop("_n_rated")
    # Drive the lookup from the smaller side: the neighbour list or the user's ratings.
    list_is_shorter = F.size("sims") <= n_rated
    by_list = get_trigger_neighbours(
        triggers_with_counts, index, when(list_is_shorter, n_rated).otherwise(0)
    ).drop("_n_rated")
    long_list_triggers = (
        index.join(triggers_with_counts, "trigger_mid")
        .filter(~list_is_shorter)
        .select(triggers.columns)
    )
    entries = get_trigger_neighbours(triggers.select("trigger_mid").distinct(), index)
    by_ratings = lookup(
        lookup(long_list_triggers, histories.get_rated_pairs(ratings), "uid"),
        entries,
        ["trigger_mid", "mid"],
    )
    return by_list.unionByName(by_ratings)


def _events_to_triggers(events: DataFrame) -> DataFrame:
    return events.select("event_id", "uid", col("mid").alias("trigger_mid"))


def _filter_to_event_users(events: DataFrame, ratings: DataFrame) -> DataFrame:
    return lookup(ratings, events.select("uid").distinct(), "uid", "left_semi")


def _materialize_latest_triggers(
    ratings: DataFrame, settings: ScoringSettings
) -> DataFrame:
    return materialize(
        histories.build_latest_triggers(ratings, settings.history_length)
    )
