"""Exact running distinct counts of arrivals, and the two streaming tables built on them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import Columns, union_all
from landfall.operators.id_sets import id_bucket, id_bitmap_agg
from landfall.operators.joins import lookup
from landfall.operators.keys import all_not_null
from landfall.operators.ranking import top_n_per_group
from landfall.plans.arrivals import ARRIVAL_ID
from landfall.plans.ports import normalise_port_cities, read_ports
from landfall.session import limit_shuffle_coalescing
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources
from landfall.streaming.runner import run_stream, stream_reports

_MONTH_COLUMNS = {"year": "int", "month": "int"}
_PORT_DAY_COLUMNS = {"port_code": "string", "arrival_date": "date"}
_MODE_CITY_COLUMNS = {"mode_of_travel": "string", "city": "string", "state": "string"}
_REPORT_STATS_COLUMNS = {"reports": "bigint", "last_file": "date"}

DAILY_PORT_COUNTS = TableLayout(
    "daily_port_counts",
    {
        **_PORT_DAY_COLUMNS,
        "arrivals": "bigint",
        **_REPORT_STATS_COLUMNS,
        **_MONTH_COLUMNS,
    },
    tuple(_MONTH_COLUMNS),
)

CITY_LEADERBOARD = TableLayout(
    "city_leaderboard",
    {**_MONTH_COLUMNS, **_MODE_CITY_COLUMNS, "arrivals": "bigint", "rank": "int"},
    tuple(_MONTH_COLUMNS),
)


class RunningCounts:
    """Counts distinct ids per month and group across micro-batches.

    Each batch stores bitmaps of the ids that are new to each group, along with the resulting deltas
    to the group totals. From earlier batches it reads only the bitmaps overlapping its id range
    and the totals for its months. A batch overwrites only its own partitions, so replaying it is
    idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str, group: Columns):
        self._group = [*_MONTH_COLUMNS, *group]
        columns = {
            **_MONTH_COLUMNS,
            **group,
            **_REPORT_STATS_COLUMNS,
            "batch_id": "bigint",
        }
        bitmap_columns = {**columns, "block": "bigint", "members": "bigint"}
        self._seen = warehouse.table(
            TableLayout(
                f"_state/{name}_ids",
                bitmap_columns,
                ("batch_id",),
                "block",
                rebalance=False,
            )
        )
        # Two layouts over the same table: writes use month and batch, reads use month only.
        deltas_layout = TableLayout(
            f"_state/{name}_gains", {**columns, "arrivals": "bigint"}
        )
        self._gains = warehouse.table(
            replace(deltas_layout, partition_by=(*_MONTH_COLUMNS, "batch_id"))
        )
        self._gains_by_month = warehouse.table(
            replace(deltas_layout, partition_by=tuple(_MONTH_COLUMNS))
        )

    def add(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the counts and return the totals for all groups in the affected months.

        The totals are `arrivals` (distinct ids), `reports` (row count) and `last_file`.
        """
        reports = reports.withColumn("block", id_bucket(ARRIVAL_ID))
        stored_bitmaps = self._seen.read_overlapping(reports, ["block"])
        unseen_mask = F.expr("~coalesce(bit_or(members), 0L)")
        new_bitmaps = (
            union_all([reports, stored_bitmaps.filter(F.col("batch_id") < batch_id)])
            .groupBy(*self._group, "block")
            .agg(
                id_bitmap_agg(ARRIVAL_ID).bitwiseAND(unseen_mask).alias("members"),
                F.count(ARRIVAL_ID).alias("reports"),
                F.max("file_month").alias("last_file"),
                F.lit(batch_id).alias("batch_id"),
            )
        )
        # Bitmaps have a small shuffle size, but each task holds them twice: to aggregate and to sort.
        with limit_shuffle_coalescing(new_bitmaps.sparkSession):
            self._seen.overwrite_partitions(new_bitmaps.filter("reports > 0"))

        batch_bitmaps = self._seen.read().filter(F.col("batch_id") == batch_id)
        deltas = self._totals(
            batch_bitmaps.withColumn("arrivals", F.bit_count("members"))
        )
        self._gains.overwrite_partitions(deltas.withColumn("batch_id", F.lit(batch_id)))
        return self._totals(
            self._gains_by_month.read_overlapping(batch_bitmaps, _MONTH_COLUMNS)
        )

    def _totals(self, partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*self._group).agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("reports").alias("reports"),
            F.max("last_file").alias("last_file"),
        )


def stream_daily_port_counts(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the arrival counts per port and day.

    Late reports are always counted under their arrival date, with no lateness cutoff.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(DAILY_PORT_COUNTS)
    counts = RunningCounts(warehouse, DAILY_PORT_COUNTS.name, _PORT_DAY_COLUMNS)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        table.overwrite_partitions(counts.add(reports, batch_id))

    stream = stream_reports(spark, sources).filter(all_not_null(*_PORT_DAY_COLUMNS))
    stream = stream.selectExpr(
        "year(arrival_date) AS year",
        "month(arrival_date) AS month",
        *_PORT_DAY_COLUMNS,
        "immigration_id",
        "file_month",
    )
    run_stream(warehouse, "stream_daily_port_counts", stream, process_batch, interval)
    return table.read().drop(*_MONTH_COLUMNS)


def stream_top_arrival_cities(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    interval: str | None = None,
    top: int = 3,
) -> DataFrame:
    """Incrementally update and return the top arrival cities per month and mode of travel.

    Counts are kept for every city, so late reports can promote a previously unranked one.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(CITY_LEADERBOARD)
    counts = RunningCounts(warehouse, CITY_LEADERBOARD.name, _MODE_CITY_COLUMNS)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        totals = counts.add(reports, batch_id)
        leaderboard = top_n_per_group(
            totals, [*_MONTH_COLUMNS, "mode_of_travel"], "arrivals", top
        )
        table.overwrite_partitions(leaderboard)

    stream = stream_reports(spark, sources).filter(all_not_null(*_MONTH_COLUMNS))
    stream = lookup(
        stream, normalise_port_cities(read_ports(spark, sources)), "port_code"
    )
    stream = stream.select(
        *_MONTH_COLUMNS, *_MODE_CITY_COLUMNS, "immigration_id", "file_month"
    )
    run_stream(warehouse, "stream_top_arrival_cities", stream, process_batch, interval)
    return table.read()
