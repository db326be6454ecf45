"""Declared schemas of the source and target tables.

Timestamps are wall-clock values without a zone (``TIMESTAMP_NTZ``), so every
comparison and date extraction is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SKILL_GROUP_STREAM = _schema(
    ("skill_group_stream_id", _L), ("demand_stream_id", _L), ("skill_group_id", _L),
    ("effective_start_ts", _TS), ("effective_end_ts", _TS))

SKILL_GROUP_MAPPING = _schema(
    ("skill_group_id", _L), ("skill_type_cd", _S),
    ("effective_start_ts", _TS), ("effective_end_ts", _TS))

DEMAND_STREAM_SUPPLY = _schema(
    ("demand_stream_id", _L), ("team_member_id", _L), ("effective_dt", _D),
    ("effective_end_ts", _TS), ("last_updt_ts", _TS))

DEMAND_STREAM_SUPPLY_SKILL = _schema(
    ("team_member_id", _L), ("effective_dt", _D), ("skill_cd", _S),
    ("effective_end_ts", _TS), ("last_updt_ts", _TS))

DS_SKILL_GROUP_ASSIGNMENT = _schema(
    ("ds_skill_group_assignment_id", _L), ("batch_job_instance_log_id", _L),
    ("effective_dt", _D), ("team_member_id", _L), ("demand_stream_id", _L),
    ("skill_group_stream_id", _L), ("skill_group_id", _L),
    ("effective_start_ts", _TS), ("effective_end_ts", _TS),
    ("create_user_id", _S), ("create_ts", _TS),
    ("last_updt_user_id", _S), ("last_updt_ts", _TS))

BATCH_JOB_INSTANCE_LOG = _schema(
    ("batch_job_instance_log_id", _L), ("job_name", _S), ("as_of_ts", _TS),
    ("start_ts", _TS), ("end_ts", _TS), ("status", _S), ("create_user_id", _S))

TEXT_LINES = T.StructType([
    T.StructField("line_id", _L, True), T.StructField("file_name", _S, True),
    T.StructField("line_no", T.IntegerType(), True), T.StructField("value", _S, True)])

TABLES: dict[str, T.StructType] = {
    "skill_group_stream": SKILL_GROUP_STREAM,
    "skill_group_mapping": SKILL_GROUP_MAPPING,
    "demand_stream_supply": DEMAND_STREAM_SUPPLY,
    "demand_stream_supply_skill": DEMAND_STREAM_SUPPLY_SKILL,
    "ds_skill_group_assignment": DS_SKILL_GROUP_ASSIGNMENT,
    "batch_job_instance_log": BATCH_JOB_INSTANCE_LOG,
    "text_lines": TEXT_LINES,
}

# Natural key of an assignment row: one qualified member for one link on one day.
ASSIGNMENT_KEY = ["effective_dt", "team_member_id", "demand_stream_id",
                  "skill_group_stream_id", "skill_group_id"]

ASSIGNMENT_COLUMNS = [f.name for f in DS_SKILL_GROUP_ASSIGNMENT.fields]
