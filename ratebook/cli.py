"""Run the jobs on a store, or a query on a store or a folder of tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ratebook.operators.publishing import Signature
from ratebook.plans import archive, ingest, load, load_reports, publish, staging
from ratebook.plans.load_plan import Load, LoadOptions
from ratebook.plans.quarantine import quarantine_orphans
from ratebook.plans.restore import restore_card_versions
from ratebook.queries.listing import get_all_queries
from ratebook.reports.mapping_health import get_current_source_prices
from ratebook.schemas import INPUT_SCHEMAS
from ratebook.session import get_spark
from ratebook.sources import delimited, xml
from ratebook.sources.claims import StoreBusyError
from ratebook.sources.store import DEFAULT_BUCKETS, Store, open_tables
from ratebook.streaming import batches, inbox, lines
from ratebook.streaming.runner import StreamOptions, read_stream

# Maps each stream name to its start function and source tables.
_STREAMS = {
    "stage-lines": (inbox.stage_lines, ["price_inbox"]),
    "track-files": (inbox.track_files, ["price_inbox"]),
    "track-arrivals": (inbox.track_arrivals, ["price_inbox"]),
    "validate-lines": (lines.validate_lines, ["price_lines"]),
    "latest-prices": (lines.keep_latest_prices, ["price_lines", "price_batches"]),
    "load-batches": (batches.load_arriving_batches, ["price_batches"]),
}


def _open_store(args: Namespace) -> Store:
    """Open the store, exiting if it is missing so a mistyped path is not a silent no-op."""
    store = Store(get_spark(), args.store)
    if not store.commit_no:
        raise SystemExit(
            f"No store at {args.store}. Create one with: ratebook init STORE TABLES"
        )
    return store


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        commit=not args.dry_run,
        trace=args.trace,
        strict=args.strict,
        batches_per_commit=args.batches_per_commit,
        signature=Signature.now(args.user),
    )


def _show_load_result(result: Load) -> None:
    _show_status_totals(load_reports.batch_outcomes(result), "n_cards")
    if not result.ambiguous.isEmpty():
        result.ambiguous.orderBy("batch_id").show(truncate=False)


def _show_status_totals(outcomes: DataFrame, count_col: str) -> None:
    load_reports.totals_by_status(outcomes, count_col).orderBy("status").show(
        truncate=False
    )


def _init(args: Namespace) -> None:
    """Create a store that starts from a folder of tables, or from another store."""
    store = Store(get_spark(), args.store, args.buckets).attach(args.tables)
    print(f"Attached {', '.join(store.table_names)}.")


def _install(args: Namespace) -> None:
    """Empty the staging tables and load the mapping afresh."""
    store = _open_store(args)
    mapping = open_tables(store.spark, args.tables).price_mapping
    try:
        staging.install_staging(store, mapping, args.strict).show()
    except staging.InvalidMappingError as exc:
        exc.faulty_rows.show(truncate=False)
        raise


def _ingest(args: Namespace) -> None:
    """Register the new files of the inbox as pending batches."""
    store = _open_store(args)
    if args.files:
        ingest.receive_files(store, args.files)
    totals = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ("n_staged", "n_rejected")
    ]
    ingest.ingest_inbox(store).selectExpr("count(*) AS n_files", *totals).show(
        truncate=False
    )


def _validate(args: Namespace) -> None:
    """Check the pending batches against the mapping."""
    _show_status_totals(load.validate_pending(_open_store(args)), "n_lines")


def _load(args: Namespace) -> None:
    """Validate, apply and publish the pending batches."""
    _show_load_result(load.load_pending(_open_store(args), _build_load_options(args)))


def _apply(args: Namespace) -> None:
    """Apply batches that are validated already."""
    _show_load_result(
        load.apply_batches(
            _open_store(args), args.ids or None, _build_load_options(args)
        )
    )


def _requeue(args: Namespace) -> None:
    """Try the rejected batches again."""
    _show_load_result(
        load.requeue_rejected(_open_store(args), _build_load_options(args))
    )


def _publish(args: Namespace) -> None:
    """Publish every stored draft as it stands."""
    published = publish.publish_drafts(_open_store(args), Signature.now(args.user))
    print(f"Published {published.card_versions.count()} versions.")


def _archive(args: Namespace) -> None:
    """Move the lines of finished batches to the history."""
    print(
        f"Added {archive.archive_finished_lines(_open_store(args)).count()} lines to the history."
    )


def _purge(args: Namespace) -> None:
    """Move the card versions that were superseded by a time to the archive."""
    archived = archive.purge_old_versions(_open_store(args), args.cutoff)
    print(f"Moved {archived.card_versions.count()} versions.")


def _restore(args: Namespace) -> None:
    """Publish every changed card again as it stood at a time, and reset its draft."""
    signature = Signature.now(args.user)
    effective_at = args.effective_at or signature.modified_at
    cards = restore_card_versions(
        _open_store(args), args.restore_point, effective_at, signature
    )
    cards.groupBy("status").count().orderBy("status").show()


def _quarantine(args: Namespace) -> None:
    """Move the rows that belong to no card version out of the catalog."""
    for name, orphans in quarantine_orphans(_open_store(args)).items():
        print(f"Moved {orphans.count()} rows of {name}.")


def _compact(args: Namespace) -> None:
    """Rewrite tables as one folder each."""
    archive.compact(_open_store(args), args.names)


def _stream(args: Namespace) -> None:
    """Run a stream over the Parquet files that arrive under SOURCE/<table>."""
    store, (start_stream, tables) = _open_store(args), _STREAMS[args.name]
    sources = [
        read_stream(store.spark, f"{args.source}/{table}", table) for table in tables
    ]
    start_stream(*sources, store, StreamOptions(every=args.every)).awaitTermination()


def _export_prices(args: Namespace) -> None:
    """Write the live prices as price files, and print their folder."""
    print(
        delimited.export_price_files(
            get_current_source_prices(_open_store(args).tables()), args.root
        )
    )


def _export_xml(args: Namespace) -> None:
    """Write tables as XML, and print their folders."""
    store = _open_store(args)
    paths = xml.export_xml(
        store.spark, store.tables(), args.root, args.include, args.exclude
    )
    print(*paths.values(), sep="\n")


def _import_xml(args: Namespace) -> None:
    """Replace tables with those of an XML export."""
    table_names = xml.import_xml(
        _open_store(args), args.root, args.include, args.exclude
    )
    print(f"Imported {', '.join(table_names)}.")


def _list_queries(_args: Namespace) -> None:
    """List the queries."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name:31} {query.__doc__}")


def _run_query(args: Namespace) -> None:
    """Run a query. It changes nothing in the store or folder."""
    if args.name not in get_all_queries():
        raise SystemExit(f"No query {args.name}. List them with: ratebook queries")
    df = get_all_queries()[args.name](get_spark(), args.folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ratebook", description=__doc__)
    parser.add_argument("-v", "--verbose", action="store_true", help="log each step")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    store_args, user_args, load_args, export_args, table_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    store_args.add_argument("store", help="the root folder of the store")
    user_args.add_argument(
        "--user", default="loader", help="who signs the new versions"
    )
    load_args.add_argument("--dry-run", action="store_true", help="save nothing")
    load_args.add_argument(
        "--trace", action="store_true", help="list cards in the error texts"
    )
    load_args.add_argument(
        "--strict", action="store_true", help="refuse codes with several ids"
    )
    load_args.add_argument(
        "--batches-per-commit", type=int, metavar="N", help="commit in slices"
    )
    export_args.add_argument("root", help="the folder of the export")
    table_args.add_argument(
        "--include", nargs="+", default=list(INPUT_SCHEMAS), metavar="TABLE"
    )
    table_args.add_argument(
        "--exclude", nargs="+", default=[], metavar="TABLE", help="exclusion wins"
    )

    init = add_command("init", _init, store_args)
    init.add_argument("tables", help="where to start from")
    init.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="for rows that change"
    )
    install = add_command("install", _install, store_args)
    install.add_argument("tables", help="where the mapping lies")
    install.add_argument(
        "--strict", action="store_true", help="refuse a faulty mapping"
    )
    add_command("ingest", _ingest, store_args).add_argument(
        "--files", help="a folder of price files"
    )
    add_command("validate", _validate, store_args)
    add_command("load", _load, store_args, user_args, load_args)
    apply = add_command("apply", _apply, store_args, user_args, load_args)
    apply.add_argument(
        "ids", type=int, nargs="*", help="batch ids; all validated ones by default"
    )
    add_command("requeue", _requeue, store_args, user_args, load_args)
    add_command("publish", _publish, store_args, user_args)
    add_command("archive", _archive, store_args)
    purge = add_command("purge", _purge, store_args)
    purge.add_argument("cutoff", type=datetime.fromisoformat, help="such as 2025-01-01")
    restore = add_command("restore", _restore, store_args, user_args)
    restore.add_argument(
        "restore_point", type=datetime.fromisoformat, help="such as 2025-01-01"
    )
    restore.add_argument(
        "--effective-at", type=datetime.fromisoformat, help="now by default"
    )
    add_command("quarantine", _quarantine, store_args)
    add_command("compact", _compact, store_args).add_argument(
        "names", nargs="+", metavar="table"
    )
    stream = add_command("stream", _stream, store_args)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("source")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_command("export-prices", _export_prices, store_args, export_args)
    add_command("export-xml", _export_xml, store_args, export_args, table_args)
    add_command("import-xml", _import_xml, store_args, export_args, table_args)
    add_command("queries", _list_queries)
    query = add_command("query", _run_query)
    query.add_argument("name")
    query.add_argument("folder", help="a store, or a folder of tables")
    query.add_argument(
        "--out", help="write all rows to this new folder instead of showing some"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("ratebook").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, StoreBusyError, ValueError) as exc:
        raise SystemExit(str(exc)) from exc
