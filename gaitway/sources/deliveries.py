"""Replay historical data in daily batches by arrival date."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame

from gaitway.functions.times import utc_date
from gaitway.session import get_unset_defaults, settings
from gaitway.sources import files

_DATE_COLUMN = "delivery_date"
# By default each task sorts its whole input by date, which takes over ten times its on-disk size. One concurrent writer
# per date avoids the sort. Small splits limit how much a task buffers, or sorts if it has more dates than writers.
_SPLIT_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
}


class DailyReplay:
    """Replays a table's rows unchanged into ``inbox``, one UTC date of ``arrival_col`` at a time, oldest first.

    The table is partitioned in a single pass. Each iteration moves the next partition into the inbox and yields its
    date, so a stream reading the inbox sees late-arriving rows as it would have in production.
    """

    def __init__(self, df: DataFrame, arrival_col: str) -> None:
        self._spark = df.sparkSession
        run_folder = files.create_run_folder(self._spark, "deliveries")
        self._waiting = f"{run_folder}/waiting"
        self.inbox = f"{run_folder}/inbox"
        files.make_folder(self._spark, self.inbox)
        with settings(self._spark, get_unset_defaults(self._spark, _SPLIT_SETTINGS)):
            df.withColumn(_DATE_COLUMN, utc_date(arrival_col)).write.parquet(
                self._waiting, partitionBy=_DATE_COLUMN
            )

    def __iter__(self) -> Iterator[date]:
        for name in files.list_names(self._spark, self._waiting):
            if name.startswith(f"{_DATE_COLUMN}="):
                files.move(
                    self._spark, f"{self._waiting}/{name}", f"{self.inbox}/{name}"
                )
                yield date.fromisoformat(name.partition("=")[2])
