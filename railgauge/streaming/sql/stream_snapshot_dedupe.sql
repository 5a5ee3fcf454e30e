SELECT timestamp_unix, msg_offset, oid, timestamp_text, len(lines)::INT AS entry_count FROM {{first_messages}}
