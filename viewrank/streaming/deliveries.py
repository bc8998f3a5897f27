"""Replay stored topics into a streaming job, one arrival date at a time."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, to_date

from viewrank.operators.lookup import lookup_join
from viewrank.operators.users import LOG_ORDER
from viewrank.sources.topics import read_topic
from viewrank.storage import Folder, TempFolder


class Delivery(NamedTuple):
    """A delivery's 1-based sequence number, its date, and the topics it contains records for."""

    number: int
    day: date
    topics: list[str]


class DailyDeliveries:
    """A landing zone with one numbered directory per delivery, holding that day's records for all ``topics``."""

    def __init__(self, folder: Folder, **topics: DataFrame) -> None:
        self._folder, self._topics = folder, topics
        # Input glob for each topic. An empty delivery 0 lets a job start before any data has arrived.
        self.locations = {
            topic: f"{folder.path}/delivery-*/{topic}" for topic in topics
        }
        for topic in topics:
            (folder / f"delivery-0/{topic}").create()

    def __iter__(self) -> Iterator[Delivery]:
        """Write undelivered records to the landing zone, yielding after each day so the job can run.

        On resume, the last existing delivery is yielded first in case its run did not finish. New records dated on
        or before that day follow as an additional delivery for that day.
        """
        last_number = self._folder.count_numbered("delivery-") - 1
        last_day = self._delivery(last_number).day if last_number else None
        if last_number:
            yield self._delivery(last_number)

        staging = TempFolder(self._folder, "_waiting")
        try:
            for topic, records in self._topics.items():
                pending_df = (
                    self._undelivered(topic, records) if last_number else records
                )
                dated_df = pending_df.withColumn(
                    "day", greatest(to_date("arrived_at"), lit(last_day))
                )
                dated_df.hint("rebalance", "day").write.parquet(
                    (staging / topic).path, partitionBy="day"
                )
            days = {
                name.removeprefix("day=")
                for topic in self._topics
                for name in (staging / topic).names("day=")
            }
            for number, day in enumerate(sorted(days), last_number + 1):
                (delivery_dir := staging / day).write_note("day", day)
                for topic in self._topics:
                    if (records := staging / f"{topic}/day={day}").exists():
                        records.move_to(delivery_dir / topic)
                delivery_dir.move_to(self._folder / f"delivery-{number}")
                yield self._delivery(number)
        finally:
            staging.discard()

    def _delivery(self, number: int) -> Delivery:
        delivery_dir = self._folder / f"delivery-{number}"
        topics = [topic for topic in self._topics if (delivery_dir / topic).exists()]
        return Delivery(
            number, date.fromisoformat(delivery_dir.read_note("day")), topics
        )

    def _undelivered(self, topic: str, records: DataFrame) -> DataFrame:
        offsets = read_topic(
            self._folder.spark, self.locations[topic], records.schema
        ).select(*LOG_ORDER)
        return lookup_join(records, offsets.distinct(), LOG_ORDER, "left_anti")
