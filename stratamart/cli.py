"""Set up, load, repair and inspect a sales warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stratamart.dimension.repairs import close_surplus_versions, migrate_keys
from stratamart.facts.keys import repair_keys
from stratamart.facts.retention import ORDER_ARCHIVE, expire_runs
from stratamart.operators.upsert import MergeConflict
from stratamart.plans.catch_up import (
    QUARANTINED_CUSTOMERS,
    QUARANTINED_ORDERS,
    CatchUpJob,
)
from stratamart.plans.compaction import TARGET_FILE_BYTES, compact
from stratamart.plans.erasure import erase_names
from stratamart.plans.history import HistoryJob
from stratamart.plans.housekeeping import row_counts, set_up, tear_down
from stratamart.plans.load import PUBLISHED, RUN_LOG
from stratamart.plans.release import (
    HELD_ORDERS,
    RELEASED_ORDERS,
    ReleasingJob,
    waiting_orders,
)
from stratamart.plans.rollback import roll_back
from stratamart.plans.sales_mart import ForwardOnlyJob, SalesMartJob
from stratamart.quality.gate import InvalidData
from stratamart.quality.results import DQ_RESULTS, latest_results
from stratamart.queries import all_queries
from stratamart.session import build_session
from stratamart.sources.extracts import (
    RUN_ID_FORMAT,
    read_feeds,
    read_input,
    read_inputs,
    run_id_at,
)
from stratamart.sources.synthetic import synthetic_customers, synthetic_orders
from stratamart.storage.folders import Folder
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    LAYER_TABLES,
    ORDERS,
    Warehouse,
)
from stratamart.streaming.customers import LiveDimension, OrdersAfterChange
from stratamart.streaming.monitors import MessageQuality, OverdueOrders
from stratamart.streaming.orders import (
    BronzeIngest,
    DeliveryDedup,
    LiveSalesMart,
    OrderUpsert,
)
from stratamart.streaming.sessions import LiveSessions

logger = logging.getLogger(__name__)

Command = Callable[[Namespace], int | None]

QUARANTINE_TABLES = (
    QUARANTINED_CUSTOMERS,
    QUARANTINED_ORDERS,
    HELD_ORDERS,
    RELEASED_ORDERS,
)
RECORD_TABLES = (RUN_LOG, DQ_RESULTS, *QUARANTINE_TABLES, ORDER_ARCHIVE)

# The load job for each way of treating late customer rows.
LOAD_JOBS = {"keep": SalesMartJob, "ignore": ForwardOnlyJob, "weave": HistoryJob}

# Each streaming job, and the input tables that it needs besides its streams.
STREAM_JOBS = {
    "bronze": (BronzeIngest, ()),
    "sales-mart": (LiveSalesMart, ("stored_dim_customer",)),
    "deliveries": (DeliveryDedup, ()),
    "orders": (OrderUpsert, ()),
    "dimension": (LiveDimension, ()),
    "message-quality": (MessageQuality, ()),
    "orders-after-change": (OrdersAfterChange, ()),
    "sessions": (LiveSessions, ()),
    "overdue": (OverdueOrders, ("etl_runs",)),
}


def setup(options: Namespace) -> None:
    """Create the databases, the layer tables, the analysts' view and the tables of record, where they are missing."""
    warehouse = set_up(
        _session(), options.storage_path, options.database, options.business_database
    )
    for table in RECORD_TABLES:
        warehouse.table(table)


def teardown(options: Namespace) -> None:
    """Drop the view, the tables and the databases from the catalog. The tables' files stay."""
    tear_down(
        _session(), options.storage_path, options.database, options.business_database
    )


def adopt(options: Namespace) -> None:
    """Take over the stored dimension and fact of a data folder, unchecked, to load further runs on top of them."""
    dimension, facts = read_inputs(
        _session(), options.data_dir, "stored_dim_customer", "stored_fct_orders"
    )
    _warehouse(options).adopt({DIM_CUSTOMER: dimension, FCT_ORDERS: facts})


def run(options: Namespace) -> None:
    """Load one run of the extracts through all layers, replacing what it published before."""
    _load_job(options).run(options.run_id)


def backfill(options: Namespace) -> int:
    """Load all extracted runs that aren't finished yet. Exits with 1 if any of them was stopped."""
    job = _load_job(options)
    outcomes = job.backfill(job.extracted_runs())
    for run_id, outcome in outcomes.items():
        print(run_id, outcome)
    return int(any(outcome != PUBLISHED for outcome in outcomes.values()))


def rollback(options: Namespace) -> None:
    """Take the last gated run out of all layers again, with its changes to the dimension."""
    roll_back(_warehouse(options), options.run_id)


def catch_up(options: Namespace) -> None:
    """Load all extracts as one run, setting bad rows aside."""
    CatchUpJob(_warehouse(options), *read_feeds(_session(), options.data_dir)).run(
        options.run_id
    )


def release(options: Namespace) -> None:
    """Load all unfinished runs without gates, holding each order back until its customer has a state."""
    job = ReleasingJob(_warehouse(options), *read_feeds(_session(), options.data_dir))
    job.backfill(job.extracted_runs())
    print(f"Orders still waiting: {waiting_orders(job.warehouse).count()}")


def demo(options: Namespace) -> None:
    """Load one run of made-up extracts through the gated layers."""
    started_at = datetime.strptime(options.run_id, RUN_ID_FORMAT)
    customers = synthetic_customers(_session(), started_at, options.customers)
    orders = synthetic_orders(_session(), started_at, options.orders, options.customers)
    SalesMartJob(_warehouse(options), customers, orders).run(run_id_at(started_at))


def stream(options: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in landing folders."""
    kind, fixed = STREAM_JOBS[options.job]
    if len(options.landing) != len(kind.inputs):
        raise SystemExit(
            f"The job {options.job} takes {len(kind.inputs)} --landing folder(s)"
        )
    if fixed and not options.data_dir:
        raise SystemExit(
            f"The job {options.job} needs --data-dir for {', '.join(fixed)}"
        )
    job = kind(
        Folder(_session(), options.folder),
        *read_inputs(_session(), options.data_dir, *fixed),
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(*job.streams_from(*options.landing), **trigger).awaitTermination()
    _show(job.read(), options)


def repair(options: Namespace) -> None:
    """Close surplus open versions, replace keys made in another time zone, and re-key facts with a dangling key."""
    warehouse = _warehouse(options)
    warehouse.table(DIM_CUSTOMER).update(close_surplus_versions, "open version repair")
    print(f"Keys moved to UTC: {migrate_keys(warehouse).count()}")
    broken = repair_keys(
        warehouse.table(FCT_ORDERS), warehouse.table(DIM_CUSTOMER).read()
    )
    print(
        f"Facts re-keyed: {broken.filter('new_sur_id IS NOT NULL').count()} of {broken.count()} without a valid key"
    )


def expire(options: Namespace) -> None:
    """Archive the totals of old finished runs and take their rows out of the fact."""
    warehouse = _warehouse(options)
    runs = read_input(_session(), options.data_dir, "etl_runs")
    for run_id in expire_runs(
        warehouse, warehouse.table(DIM_CUSTOMER).read(), runs, options.runs_kept
    ):
        print(run_id, "expired")


def erase(options: Namespace) -> int:
    """Remove the names of customers who asked for it. Exits with 1, and lists them, while old copies are left."""
    left_over = erase_names(
        _warehouse(options),
        read_input(_session(), options.data_dir, "erasure_requests"),
    )
    for folder in left_over:
        print(folder.path)
    return int(bool(left_over))


def compact_bronze(options: Namespace) -> None:
    """Join small files in the bronze tables, and list the old copies whose retention is over."""
    warehouse = _warehouse(options)
    retention = timedelta(hours=options.retention_hours)
    for table in (CUSTOMER, ORDERS):
        for folder in compact(warehouse.table(table), retention, options.target_bytes):
            print(folder.path)


def superseded(options: Namespace) -> None:
    """List the folders that no table uses any more. Ask while no load runs; nothing is removed."""
    warehouse = _warehouse(options)
    for table in (*LAYER_TABLES, *RECORD_TABLES):
        for folder in warehouse.table(table).superseded():
            print(folder.path)


def status(options: Namespace) -> None:
    """Show the latest runs, the rows that each table holds of them, and the latest quality results."""
    warehouse = _warehouse(options)
    counts = row_counts(
        {table.name: warehouse.table(table).read() for table in LAYER_TABLES}
    )
    for rows in (warehouse.table(RUN_LOG).read(), counts):
        _show(rows.orderBy("run_id", ascending=False), options)
    _show(latest_results(warehouse, options.rows), options)


def sql(options: Namespace) -> None:
    """Run an SQL statement with the warehouse's tables and view in the catalog."""
    setup(options)
    _show(_session().sql(options.statement), options)


def queries(_: Namespace) -> None:
    """List the queries and what each does."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a query on a data folder."""
    rows = all_queries()[options.name](_session(), options.data_dir)
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows, options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if a gate or a merge stopped a run."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stratamart").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (InvalidData, MergeConflict) as failure:
        logger.error("%s", failure)
        return 1


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        _session(), options.storage_path, options.database, options.business_database
    )


def _load_job(options: Namespace) -> SalesMartJob:
    return LOAD_JOBS[options.late_rows](
        _warehouse(options), *read_feeds(_session(), options.data_dir)
    )


def _show(rows: DataFrame, options: Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _parser() -> ArgumentParser:
    warehouse, extracts, loading, display, timed = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--storage-path", required=True, help="folder of the warehouse's tables"
    )
    warehouse.add_argument(
        "--database",
        default="shop",
        help="database of the tables (default: %(default)s)",
    )
    warehouse.add_argument(
        "--business-database", help="database of the view (default: DATABASE_business)"
    )
    extracts.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables, each as NAME.parquet",
    )
    loading.add_argument(
        "--late-rows",
        choices=LOAD_JOBS,
        default="keep",
        help="keep late customer rows as open versions, ignore them, or weave them into the history and load "
        "without gates (default: %(default)s)",
    )
    display.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    timed.add_argument(
        "--run-id",
        default=run_id_at(),
        help="the start as yyyy-MM-dd-HH-mm (default: now, in UTC)",
    )

    parser = ArgumentParser(prog="stratamart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(setup, warehouse)
    add(teardown, warehouse)
    add(adopt, warehouse, extracts)
    add(run, warehouse, extracts, loading).add_argument(
        "--run-id", required=True, help="the run whose rows to load"
    )
    add(backfill, warehouse, extracts, loading)
    add(rollback, warehouse).add_argument(
        "--run-id", required=True, help="the run to take out"
    )
    add(catch_up, warehouse, extracts, timed)
    add(release, warehouse, extracts)

    sizes = add(demo, warehouse, timed)
    sizes.add_argument(
        "--customers",
        type=int,
        default=1_000,
        help="customers to make up (default: %(default)s)",
    )
    sizes.add_argument(
        "--orders",
        type=int,
        default=10_000,
        help="orders to make up (default: %(default)s)",
    )

    live = add(stream, display)
    live.add_argument("job", choices=STREAM_JOBS)
    live.add_argument(
        "--folder", required=True, help="folder of the job's progress and tables"
    )
    live.add_argument(
        "--landing",
        required=True,
        nargs="+",
        help="folder of each input stream, orders first",
    )
    live.add_argument(
        "--data-dir",
        help="folder of the input tables that some jobs need besides their streams",
    )
    live.add_argument(
        "--every",
        help="keep running, with a batch this often, such as '1 minute' (default: catch up)",
    )

    add(repair, warehouse)
    add(expire, warehouse, extracts).add_argument(
        "--runs-kept", type=int, required=True, help="finished runs to keep"
    )
    add(erase, warehouse, extracts)
    files = add(compact_bronze, warehouse)
    files.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size (default: %(default)s)",
    )
    files.add_argument(
        "--retention-hours",
        type=float,
        required=True,
        help="how long readers may need old files",
    )
    add(superseded, warehouse)
    add(status, warehouse, display)
    add(sql, warehouse, display).add_argument("statement")
    add(queries)

    named = add(query, extracts, display)
    named.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="a name that the command `queries` lists",
    )
    named.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser
