"""Build the JSON messages that a till sends, and parse store requests.

Field names and request types follow the central service's protocol. All leaf values are strings, and
null fields are omitted. The builders expect the till's ``pos_name`` and ``host`` on each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.json_text import to_json_object, with_json_object
from tillwire.functions.structs import named
from tillwire.functions.text import format_time, parse_integer, parse_timestamp
from tillwire.operators.rows import with_row_key

# The request type for each session phase.
REQUEST_TYPES = {
    "poll": "getSyncIncData",
    "store": "storeSyncOutData",
    "apply": "applySyncOutData",
}

# Maps each store request header field to its outbox column.
HEADER_MEMBERS = {
    "ID": "id",
    "CRDATE": "created_at",
    "TABLENAME": "table_name",
    "OTYPE": "op",
    "TABLEKEY1IDNAME": "key1_name",
    "TABLEKEY1IDVAL": "key1_val",
    "TABLEKEY2IDNAME": "key2_name",
    "TABLEKEY2IDVAL": "key2_val",
}


def _build_request(phase: str, **fields: Column) -> Column:
    return to_json_object(
        syncServiceClientRequestType=F.lit(REQUEST_TYPES[phase]),
        POS_Name=F.col("pos_name"),
        POS_HOST_Name=F.col("host"),
        **fields,
    )


def build_store_requests(hydrated: DataFrame) -> DataFrame:
    """Add the JSON ``request`` that sends each hydrated entry and its payload to the service."""
    formatted_cols = {
        "id": F.col("id").cast("string"),
        "created_at": format_time(F.col("created_at")),
    }
    header = named(
        **{
            field: formatted_cols.get(name, F.col(name))
            for field, name in HEADER_MEMBERS.items()
        }
    )
    request = _build_request(
        "store", SyncDataOut=header, SyncDataOutValues=F.map_from_entries("payload")
    )
    return hydrated.withColumn("request", request)


def build_control_requests(df: DataFrame, phase: str) -> DataFrame:
    """Add a ``request`` with no payload: a ``poll`` for a till, or an ``apply`` for a stored entry."""
    if phase == "poll":
        return df.withColumn("request", _build_request(phase))
    if phase == "apply":
        return df.withColumn(
            "request",
            _build_request(phase, SyncDataOut=named(ID=F.col("id").cast("string"))),
        )
    raise ValueError(f"no control request belongs to phase {phase!r}")


def receipt() -> Column:
    """Build the JSON receipt that reports the outcome of an inbox entry's change to head office."""
    return to_json_object(
        POS_Name=F.col("pos_name"),
        ServerSyncDataID=F.col("chid"),
        SyncDataID=F.col("id").cast("string"),
        Status=F.col("status").cast("string"),
        AppliedDate=format_time(F.col("applied_at")),
        Msg=F.col("msg"),
    )


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse requests into ``request_type``, ``pos_name``, the header's outbox columns and the payload map ``values``.

    All of these are null if the request is not a JSON object with the expected schema.
    """
    header_schema = ",".join(f"{field}:string" for field in HEADER_MEMBERS)
    body_schema = f"""
        syncServiceClientRequestType:string,
        POS_Name:string,
        SyncDataOut:struct<{header_schema}>,
        SyncDataOutValues:map<string,string>
    """
    header = {
        name: F.col(f"_body.SyncDataOut.{field}")
        for field, name in HEADER_MEMBERS.items()
    }
    columns = header | {
        "id": parse_integer(header["id"], "bigint"),
        "created_at": parse_timestamp(header["created_at"]),
        "request_type": F.col("_body.syncServiceClientRequestType"),
        "pos_name": F.col("_body.POS_Name"),
        "values": F.col("_body.SyncDataOutValues"),
    }
    parsed = with_json_object(raw_requests, "_body", F.col("request"), body_schema)
    return parsed.withColumns(columns).drop("_body")


def validate_store_requests(raw_requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse requests and add their row key and a rejection ``reason``, which is null for valid requests."""
    has_required_fields = F.expr("id IS NOT NULL AND `values` IS NOT NULL")
    is_store = F.col("request_type").eqNullSafe(REQUEST_TYPES["store"])
    reason = F.when(~(is_store & has_required_fields), "malformed").when(
        F.expr("key1 IS NULL OR key2 IS NULL"), "names_no_row"
    )
    return with_row_key(parse_requests(raw_requests), catalog).withColumn(
        "reason", reason
    )
