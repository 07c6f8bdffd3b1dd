"""User tags as a stream, re-keyed to catalogue ids and appended.

Arriving tag rows are joined to the fixed crosswalk (a stream-static inner
join, so each tag row meets its links without any streaming state) and
appended to a Parquet table. The file sink records committed files in its
metadata log, so readers see every appended row once, and a restarted
query appends no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.model import build_usertag
from cinelake.session import new_work_dir
from cinelake.sources import Sources
from cinelake.sources.tables import read_or_empty
from cinelake.streaming.ratings import TAG_SCHEMA, read_table_stream, table_pattern


def start_usertag_append(tags: DataFrame, ml_links: DataFrame, output_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append re-keyed user tags to ``output_path`` as they arrive."""
    writer = (build_usertag(tags, ml_links).writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_usertag_append_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the tag table into the user tag table; return what was appended."""
    root = work_dir or new_work_dir(spark, "usertag-stream")
    tags = read_table_stream(spark, table_pattern(source_dir, "ml_tags"), TAG_SCHEMA)
    links = Sources(spark, source_dir)["ml_links"]
    start_usertag_append(tags, links, f"{root}/usertag", f"{root}/checkpoint").awaitTermination()
    columns = ", ".join(f"{name} {kind}" for name, kind in build_usertag(tags, links).dtypes)
    return read_or_empty(spark, f"{root}/usertag", columns)
