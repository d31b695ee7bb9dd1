"""Declared schemas and keys of the logs and feeds. Business table schemas are inferred from the source."""

# Identifies a row of a tracked table; key2 is the line number, or empty for tables with one key column.
ROW_KEY = ["source_id", "table_name", "key1", "key2"]
# Identifies an outbox or inbox entry.
ENTRY_KEY = ["source_id", "id"]
# Identifies a change event or a service reply. Rows with the same key are duplicates.
EVENT_KEY = ["source_id", "seq"]

# Outbox entry columns: the change metadata, and the delivery state updated from service replies.
ENTRY_HEADER = [
    "table_name",
    "op",
    "key1_name",
    "key1_val",
    "key2_name",
    "key2_val",
    "created_at",
]
ENTRY_STATE = ["updated_at", "status", "attempts", "applied_at", "msg"]
OUTBOX_COLUMNS = [*ENTRY_KEY, *ENTRY_HEADER, *ENTRY_STATE]

MESSAGE_HEADER = ["chid", "table_name", "key_name", "key_val", "created_at"]
INBOX_COLUMNS = [*ENTRY_KEY, *MESSAGE_HEADER, *ENTRY_STATE]

PAYLOAD = "array<struct<name:string,value:string>>"

TILLS = """
    source_id bigint, host string, resources array<struct<id:string,name:string,restype:int,content:binary>>
"""
OUTBOX = """
    source_id bigint, id bigint, table_name string, op string, key1_name string, key1_val string,
    key2_name string, key2_val string, created_at timestamp_ntz, updated_at timestamp_ntz, status int,
    attempts int, applied_at timestamp_ntz, msg string
"""
INBOX = """
    source_id bigint, id bigint, chid string, table_name string, key_name string, key_val string,
    created_at timestamp_ntz, updated_at timestamp_ntz, status int, attempts int, applied_at timestamp_ntz,
    msg string
"""
CHANGE_FEED = """
    source_id bigint, seq bigint, table_name string, op string, changed_at timestamp_ntz, changed_by string,
    old_row string, new_row string
"""
SERVICE_REPLIES = """
    source_id bigint, seq bigint, run_id bigint, phase string, entry_id bigint, replied_at timestamp_ntz,
    content_type string, body string
"""

DECLARED_SCHEMAS = {
    "tills": TILLS,
    "outbox": OUTBOX,
    "inbox": INBOX,
    "change_feed": CHANGE_FEED,
    "service_replies": SERVICE_REPLIES,
}

# Head office schemas for two business tables, used by jobs that read only messages and no till tables.
PRODUCTS = """
    source_id bigint, id string, code string, title string, pricesell decimal(12,2), packsize int,
    onsale boolean
"""
PAYMENTS = "source_id bigint, id string, receipt string, tender string, total decimal(12,2), note string"
