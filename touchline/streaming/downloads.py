"""Streaming ingestion of downloaded statistics files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, IntegerType

from touchline.session import materialize
from touchline.sources import schemas, stats_files
from touchline.sources.keyed_table import KeyedTable

# Store each line as a single row, so upserting a newer version also removes any headers it omits.
STORED_LINES_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS,
    stat_type=schemas.TEXT,
    fetched_at=schemas.INSTANT,
    file_id=schemas.COUNT,
    line_no=IntegerType(),
    headers=ArrayType(schemas.TEXT),
    cells=ArrayType(schemas.TEXT),
)


class LandedStatsStore:
    """Stores the latest line per team and stat type, and quarantines rejected files and lines."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.lines = KeyedTable(
            spark, f"{base_path}/lines", STORED_LINES_SCHEMA, stats_files.LINE_KEY
        )
        self.quarantine = KeyedTable(
            spark,
            f"{base_path}/quarantine",
            schemas.QUARANTINE_SCHEMA,
            ["file_id", "line_no"],
        )

    def merge(self, landed_files: DataFrame) -> None:
        """Parse landed files and upsert the results. Both tables are keyed, so this is idempotent."""
        parsed_lines = materialize(stats_files.parse_lines(landed_files))
        self.quarantine.put(stats_files.rejected(parsed_lines))
        self.lines.put(
            self.lines.winners(
                stats_files.accepted(parsed_lines), stats_files.LINE_VERSION
            )
        )

    def follow(self, landed_files: DataFrame) -> DataStreamWriter:
        """Build a stream writer that merges each micro-batch of landed files."""
        return landed_files.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )

    def figures(self) -> DataFrame:
        """Return one row per stored line and distinct header."""
        cells = stats_files.explode_named_cells(self.lines.read(), first_only=True)
        return cells.select(
            *stats_files.LINE_KEY, "header", "cell", "amount", "file_id"
        )
