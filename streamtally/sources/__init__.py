"""Sources: table folders, Kafka topics, recorded topic folders and line streams."""

from streamtally.sources.catalog import read_table, table_path
from streamtally.sources.lines import (LINE_SCHEMA, as_lines, line_table_stream,
                                       socket_line_stream)
from streamtally.sources.topics import (RECORD_SCHEMA, decode_records, distinct_records,
                                        kafka_subscribe, publish, recorded_topic_stream)

__all__ = [
    "LINE_SCHEMA", "RECORD_SCHEMA", "as_lines", "decode_records", "distinct_records",
    "kafka_subscribe", "line_table_stream", "publish", "read_table", "recorded_topic_stream",
    "socket_line_stream", "table_path",
]
