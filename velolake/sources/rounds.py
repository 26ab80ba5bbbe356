"""A stream source of polling rounds: each batch is the next round, numbered from 1.

A feed has no offsets to resume from, so the rounds are the offsets. A restart
goes on with the round after the last finished one and repeats an unfinished one
under its number.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader


class RoundReader(SimpleDataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"round": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"round": start["round"] + 1}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(number,) for number in range(start["round"] + 1, end["round"] + 1)])


class PollingRounds(DataSource):
    """``spark.readStream.format("polling_rounds")``, with the column ``round``."""

    @classmethod
    def name(cls) -> str:
        return "polling_rounds"

    def schema(self) -> str:
        return "round int"

    def simpleStreamReader(self, schema) -> RoundReader:
        return RoundReader()
