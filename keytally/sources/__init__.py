"""Sources: archived tables, message archives as tables or streams, topics."""

from keytally.sources.archive import (dedupe_messages, read_message_stream,
                                      read_messages, read_table, table_path)

__all__ = ["dedupe_messages", "read_message_stream", "read_messages", "read_table",
           "table_path"]
