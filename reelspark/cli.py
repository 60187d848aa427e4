"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelspark import config, tables
from reelspark.config import AlsSettings, ScoringSettings
from reelspark.plans import (
    end_to_end,
    erasure,
    loading,
    models,
    recommendations,
    statistics,
    updates,
)
from reelspark.queries import get_named_queries
from reelspark.session import build_session
from reelspark.sources.connectors import Connector
from reelspark.sources.store import FORMATS, MissingTableError, Store
from reelspark.sources.text_files import read_lines, read_lines_stream
from reelspark.streaming import documents, ingest, sessions
from reelspark.streaming import models as live_models
from reelspark.streaming import recommendations as live_lists
from reelspark.streaming import statistics as live_statistics
from reelspark.streaming.sources import FileSource, KafkaSource
from reelspark.workspace import scratch_scope

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# Jobs whose only input is the store.
PUBLISHERS = {
    "clustered-copies": loading.write_clustered,
    "search-documents": loading.export_search_documents,
    "genre-most-rated": statistics.publish_genre_most_rated,
    "audience-sketches": statistics.publish_audience_sketches,
    "split": models.write_split,
    "movie-clusters": models.cluster_movies,
    "user-recs": recommendations.publish_user_recs,
    "implicit-recs": recommendations.publish_implicit_recs,
    "neighbours": recommendations.publish_movie_neighbours,
    "missing-neighbours": updates.extend_movie_neighbours,
    "similarity-lookups": recommendations.publish_similarity_lookups,
    "recent-lists": recommendations.export_recent_ratings,
    "stream-recs": recommendations.seed_stream_recs,
}
# Jobs that merge incoming text files into the store.
MERGERS = {
    "movies": updates.merge_movie_delivery,
    "ratings": updates.merge_rating_delivery,
    "search-documents": updates.refresh_search_documents,
}
# Jobs that take a DataFrame of rating events.
REFRESHERS = {
    "serving-recs": recommendations.publish_serving_recs,
    "new-users": recommendations.publish_newcomer_recs,
    "new-movies": models.fold_in_movies,
}
# Streaming jobs, each paired with its input table definition.
STREAMS = {
    "recs": (live_lists.recommend_from_messages, tables.RATING_MESSAGES),
    "recs-from-cache": (live_lists.recommend_from_cache, tables.RATING_MESSAGES),
    "archive": (ingest.archive_messages, tables.RATING_MESSAGES),
    "event-log": (ingest.log_rating_events, tables.RATING_MESSAGES),
    "rating-files": (ingest.load_rating_files, tables.RATING_LINES),
    "ratings": (ingest.append_new_ratings, tables.RATING_EVENTS),
    "recent-ratings": (live_lists.keep_recent_ratings, tables.RATING_EVENTS),
    "movie-statistics": (live_statistics.keep_movie_statistics, tables.RATING_EVENTS),
    "trending": (live_statistics.keep_trending_movies, tables.RATING_EVENTS),
    "genre-top": (live_statistics.keep_genre_top_movies, tables.RATING_EVENTS),
    "heavy-hitters": (live_statistics.keep_frequent_ids, tables.RATING_EVENTS),
    "sessions": (sessions.keep_sessions, tables.RATING_EVENTS),
    "model-error": (live_models.watch_model_error, tables.RATING_EVENTS),
    "factor-updates": (live_models.update_factors, tables.RATING_EVENTS),
    "search-documents": (documents.keep_document_tags, tables.TAGGINGS),
}
IMPORTABLE = {
    table.name: table
    for table in (
        tables.MOVIES,
        tables.RATINGS,
        tables.TAGGINGS,
        tables.RECENT_LISTS,
        tables.USER_FACTORS,
        tables.MOVIE_FACTORS,
        tables.MOVIE_NEIGHBOURS,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"reelspark {args.command}")
    try:
        with scratch_scope(spark):
            if args.command == "query":
                _write_or_show(
                    get_named_queries()[args.name](spark, args.data_dir), args
                )
            else:
                args.run(Store(spark, args.store, args.format), args)
    except (ValueError, MissingTableError, AnalysisException) as error:
        print(f"reelspark {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_load(store: Store, args: Arguments) -> None:
    """Overwrite the stored movies, ratings, tags and search documents from text files."""
    for result in loading.load_delivery(
        store, _read_delivery(store, args), args.strict
    ):
        print(
            f"{result.feed.table.name}: {result.n_lines} lines, {result.n_malformed} malformed"
        )


def _run_check(store: Store, args: Arguments) -> None:
    """Quarantine and report malformed lines in the input files without loading them."""
    _write_or_show(loading.report_malformed(store, _read_delivery(store, args)), args)


def _merge(store: Store, args: Arguments) -> None:
    """Merge incoming movie, rating or tag files into the stored tables."""
    MERGERS[args.what](store, read_lines(store.spark, args.files))


def _run_statistics(store: Store, args: Arguments) -> None:
    """Rebuild the statistics tables, or update the monthly table with a batch of rating events."""
    if (args.events is None) != (args.batch_id is None):
        raise ValueError("--events and --batch-id go together")
    if args.events:
        statistics.refresh_monthly_statistics(
            store, _read_events(store, args), args.batch_id
        )
    else:
        statistics.run_statistics(store)


def _run_tune(store: Store, args: Arguments) -> None:
    """Evaluate the held-out error of each hyperparameter combination."""
    models.tune(store, args.ranks, args.reg_params, _build_base_settings(args)).orderBy(
        "grid_index"
    ).show(100)


def _run_train(store: Store, args: Arguments) -> None:
    """Train and save a model; with --events, save it only if it outperforms the current model on those events."""
    if args.events:
        models.retrain_and_promote(
            store, _read_events(store, args), _build_als_settings(store, args)
        ).show()
    else:
        models.train(store, _build_als_settings(store, args))


def _run_warm_start(store: Store, args: Arguments) -> None:
    """Continue training from the saved movie factors."""
    models.warm_start(store, args.name, args.iterations).orderBy("round_no").show(
        args.iterations
    )


def _run_offline(store: Store, args: Arguments) -> None:
    """Train a model and publish it with its user recommendations and similarity lists."""
    recommendations.run_offline(store, _build_als_settings(store, args))


def _run_publish(store: Store, args: Arguments) -> None:
    """Rebuild one derived table from the store."""
    PUBLISHERS[args.what](store)


def _run_refresh(store: Store, args: Arguments) -> None:
    """Update recommendations or the saved model from rating events without retraining."""
    REFRESHERS[args.what](store, _read_events(store, args))


def _run_stream(store: Store, args: Arguments) -> None:
    """Start or resume a streaming job."""
    job, table = STREAMS[args.job]
    if args.seen:
        if args.job not in ("recs", "recs-from-cache"):
            raise ValueError("--seen applies to recs and recs-from-cache")
        job = partial(job, settings=ScoringSettings(seen=args.seen))
    if args.follow_neighbours:
        if args.job != "recs":
            raise ValueError("--follow-neighbours applies to recs")
        job = partial(job, follow_neighbours=True)
    if args.sink:
        if args.job not in ("recs", "recs-from-cache", "search-documents"):
            raise ValueError(
                "--sink applies to recs, recs-from-cache and search-documents"
            )
        job = partial(job, sink=Connector(args.sink, _parse_options(args.sink_option)))
    interval = None if args.once else args.interval
    if args.kafka and table == tables.RATING_EVENTS:
        # Queries cannot share a consumer group, so the quarantine query reads the topic with its own.
        name = f"{args.job.replace('-', '_')}_topic"
        topic = _topic(args)
        quarantine = ingest.set_malformed_aside(
            name, replace(topic, group=None).read(store.spark), store, interval
        )
        _await_all(
            [
                quarantine,
                job(ingest.valid_messages(topic.read(store.spark)), store, interval),
            ]
        )
    else:
        _await_all([job(_read_topic(store, args, table), store, interval)])


def _run_all(store: Store, args: Arguments) -> None:
    """Load, compute statistics, tune, train and stream; reuse a --name to resume that run."""
    stream_fn = partial(_run_stream, store, args)
    end_to_end.run_all(
        store,
        args.name,
        _read_delivery(store, args),
        stream_fn,
        args.ranks,
        args.reg_params,
        _build_base_settings(args),
    )


def _sql(store: Store, args: Arguments) -> None:
    """Run a SQL query against the store's tables; year_month(ts) is available."""
    _write_or_show(statistics.run_sql(store, args.statement), args)


def _run_import(store: Store, args: Arguments) -> None:
    """Overwrite a table from any Spark data source."""
    table = IMPORTABLE[args.table]
    loading.replace_table(store, table, _build_connector(args).read(store.spark, table))


def _run_export(store: Store, args: Arguments) -> None:
    """Export a table to any Spark data source."""
    table = store.table(args.table)
    connector = _build_connector(args)
    (connector.keyed_by(args.key) if args.key else connector).write(
        store.read(table), args.mode
    )


def _run_sync(store: Store, args: Arguments) -> None:
    """Incrementally sync external movie documents and similarity lists with a new catalogue."""
    docs_sink, lists_sink = (
        Connector(args.connector, _parse_options(args.option + overrides))
        for overrides in (args.documents, args.lists)
    )
    for actions in updates.sync_collections(
        store, read_lines(store.spark, args.movies), docs_sink, lists_sink
    ):
        actions.groupBy("action").count().show()


def _run_compact(store: Store, args: Arguments) -> None:
    """Compact a table to remove superseded rows, and list the directories it no longer references."""
    table = store.table(args.table)
    store.compact(table)
    print(*store.unused_folders(table), sep="\n")


def _run_erase(store: Store, args: Arguments) -> None:
    """Delete inactive users, and list directories from earlier runs that may still contain their rows."""
    print(
        *erasure.erase_dormant_users(
            store, _read_events(store, args), args.active_since
        ),
        sep="\n",
    )


def _read_delivery(store: Store, args: Arguments) -> loading.Delivery:
    return loading.read_delivery(store.spark, args.movies, args.ratings, args.tags)


def _read_events(store: Store, args: Arguments) -> DataFrame:
    return store.spark.read.schema(tables.RATING_SCHEMA).parquet(args.events)


def _read_topic(store: Store, args: Arguments, table: tables.Table) -> DataFrame:
    if args.folder:
        if table == tables.RATING_LINES:
            return read_lines_stream(store.spark, args.folder)
        return FileSource(args.folder, table, args.folder_format).read(store.spark)
    if table != tables.RATING_MESSAGES:
        raise ValueError(f"{args.job} reads a --folder")
    return _topic(args).read(store.spark)


def _topic(args: Arguments) -> KafkaSource:
    if not args.topic:
        raise ValueError("--kafka needs a --topic")
    return KafkaSource(
        args.kafka,
        args.topic,
        args.starting_offsets,
        args.group,
        _parse_options(args.kafka_option),
    )


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, stopping all of them as soon as one fails."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _build_base_settings(args: Arguments) -> AlsSettings:
    return AlsSettings(iterations=args.iterations, seed=args.seed)


def _build_als_settings(store: Store, args: Arguments) -> AlsSettings:
    if args.tuned:
        return models.load_tuned_settings(store, _build_base_settings(args))
    return replace(_build_base_settings(args), rank=args.rank, reg_param=args.reg_param)


def _build_connector(args: Arguments) -> Connector:
    return Connector(args.connector, _parse_options(args.option))


def _parse_options(pairs: Sequence[str]) -> dict[str, str]:
    if not all("=" in pair for pair in pairs):
        raise ValueError("each option must be KEY=VALUE")
    return dict(pair.split("=", 1) for pair in pairs)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    (
        store_opts,
        file_opts,
        output_opts,
        fit_opts,
        model_opts,
        grid_opts,
        stream_opts,
        connector_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    store_opts.add_argument("--store", required=True, help="the store's folder")
    store_opts.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of newly written tables"
    )
    for name in ("movies", "ratings", "tags"):
        file_opts.add_argument(
            f"--{name}", required=True, help="a text file, folder or glob"
        )
    output_opts.add_argument(
        "--output",
        help="a new folder for the whole result; else its first rows are shown",
    )
    fit_opts.add_argument("--iterations", type=int, default=AlsSettings.iterations)
    fit_opts.add_argument("--seed", type=int, default=AlsSettings.seed)
    model_opts.add_argument("--rank", type=int, default=AlsSettings.rank)
    model_opts.add_argument("--reg-param", type=float, default=AlsSettings.reg_param)
    model_opts.add_argument(
        "--tuned", action="store_true", help="take both from the last tuning instead"
    )
    grid_opts.add_argument("--ranks", type=int, nargs="+", default=config.TUNING_RANKS)
    grid_opts.add_argument(
        "--reg-params", type=float, nargs="+", default=config.TUNING_REG_PARAMS
    )
    source_group = stream_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="brokers of the rating topic"
    )
    source_group.add_argument("--folder", help="a folder to watch for new files")
    kv_kwargs = {"action": "append", "default": [], "metavar": "KEY=VALUE"}
    stream_opts.add_argument("--topic", help="the name of the rating topic")
    stream_opts.add_argument(
        "--group", help="the consumer group; by default Spark makes one up"
    )
    stream_opts.add_argument(
        "--starting-offsets",
        default=KafkaSource.starting_offsets,
        help="latest, earliest, or JSON",
    )
    stream_opts.add_argument(
        "--kafka-option",
        help="such as maxOffsetsPerTrigger or kafka.sasl.mechanism",
        **kv_kwargs,
    )
    stream_opts.add_argument(
        "--sink",
        help="a Spark data source that also gets each changed list or document",
    )
    stream_opts.add_argument("--sink-option", **kv_kwargs)
    stream_opts.add_argument("--folder-format", choices=FORMATS, default="parquet")
    stream_opts.add_argument(
        "--interval",
        type=float,
        default=config.TRIGGER_SECONDS,
        help="seconds between batches",
    )
    stream_opts.add_argument(
        "--once",
        action="store_true",
        help="stop when all that has arrived is processed",
    )
    stream_opts.add_argument(
        "--seen",
        choices=("exclude", "only"),
        help="what to do with movies the user has rated",
    )
    stream_opts.add_argument(
        "--follow-neighbours",
        action="store_true",
        help="take up newly published similarity lists",
    )
    connector_opts.add_argument(
        "--connector",
        required=True,
        help="a Spark data source, such as mongodb or json",
    )
    connector_opts.add_argument("--option", **kv_kwargs)

    parser = argparse.ArgumentParser(
        prog="reelspark", description="Movie recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Store, Arguments], None], *parents: Parser
    ) -> Parser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[store_opts, *parents],
        )
        subparser.set_defaults(run=handler)
        return subparser

    events_help = "Parquet with uid, mid, score and ts"
    add_command("load", _run_load, file_opts).add_argument(
        "--strict", action="store_true", help="refuse a malformed delivery"
    )
    add_command("check", _run_check, file_opts, output_opts)
    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("what", choices=MERGERS)
    merge_parser.add_argument("files", help="a text file, folder or glob")
    statistics_parser = add_command("statistics", _run_statistics)
    statistics_parser.add_argument("--events", help=events_help)
    statistics_parser.add_argument(
        "--batch-id", type=int, help="must rise; a repeated batch is ignored"
    )
    add_command("tune", _run_tune, fit_opts, grid_opts)
    add_command("train", _run_train, fit_opts, model_opts).add_argument(
        "--events", help=events_help
    )
    warm_start_parser = add_command("warm-start", _run_warm_start)
    warm_start_parser.add_argument(
        "--name", required=True, help="of this run; a repeated name resumes"
    )
    warm_start_parser.add_argument(
        "--iterations", type=int, default=AlsSettings.iterations
    )
    add_command("offline", _run_offline, fit_opts, model_opts)
    add_command("publish", _run_publish).add_argument("what", choices=PUBLISHERS)
    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument("what", choices=REFRESHERS)
    refresh_parser.add_argument("--events", required=True, help=events_help)
    add_command("stream", _run_stream, stream_opts).add_argument("job", choices=STREAMS)
    run_all_parser = add_command(
        "run-all", _run_all, file_opts, fit_opts, grid_opts, stream_opts
    )
    run_all_parser.add_argument("--name", required=True, help="of this run")
    run_all_parser.set_defaults(job="recs")
    add_command("sql", _sql, output_opts).add_argument("statement")
    add_command("import", _run_import, connector_opts).add_argument(
        "table", choices=IMPORTABLE
    )
    export_parser = add_command("export", _run_export, connector_opts)
    export_parser.add_argument("table")
    export_parser.add_argument(
        "--mode",
        choices=("errorifexists", "append", "overwrite"),
        default="errorifexists",
    )
    export_parser.add_argument(
        "--key",
        help="the column that identifies a document in MongoDB or Elasticsearch",
    )
    sync_parser = add_command("sync", _run_sync, connector_opts)
    sync_parser.add_argument(
        "movies", help="the whole new catalogue: a text file, folder or glob"
    )
    for name in ("documents", "lists"):
        sync_parser.add_argument(
            f"--{name}",
            help=f"an option for the collection of {name} alone",
            **kv_kwargs,
        )
    add_command("compact", _run_compact).add_argument("table")
    erase_parser = add_command("erase", _run_erase)
    erase_parser.add_argument(
        "--events", required=True, help=f"{events_help}; these users stay"
    )
    erase_parser.add_argument(
        "--active-since", type=int, default=config.ACTIVE_SINCE, help="in epoch seconds"
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a dataset folder.", parents=[output_opts]
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    return parser
