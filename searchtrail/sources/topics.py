"""Decode the five activity topics from Kafka-shaped rows into typed tables.

A topic table has Kafka's columns: ``key``, ``value`` (JSON text, null for a
tombstone), ``topic``, ``partition``, ``offset`` and ``timestamp``. The same
rows come from ``spark.read.format("kafka")`` or from exported files.

Two wire shapes are accepted. The envelope shape holds the fields under
``payload`` with the client time in ``payload.localTimeStamp``, which must be a
JSON integer. The flat shape holds them at top level with the time in
``localTimestamp``, any JSON number, truncated to whole milliseconds. Unknown
fields are ignored. Parsing is one ``from_json`` pass with a typed schema and
partial results, so a field of the wrong JSON type becomes null instead of
failing the record; the validity rules below then decide.

A record is valid when it parses to an object, has its time (bookmarks are
timed by the broker instead), a non-null url and a user id (the message key,
or the body's ``userId`` when the key is null). Invalid records go to a
quarantine table with their coordinates and a reason. Rows repeated under the
same (topic, partition, offset) are one record and are kept once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import epoch_ms

COORDS = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TopicSpec:
    """What one activity topic carries beyond the common fields."""

    kind: str
    fields: tuple  # (json name, output column, Spark type)
    client_time: bool = True
    required: tuple = ()  # extra output columns that must be non-null


VISITS = TopicSpec("visit", (("state", "state", T.StringType()),))
KEYSTROKES = TopicSpec("keystroke", (("keyCode", "key_code", T.IntegerType()),))
QUERIES = TopicSpec("query", (("query", "query", T.StringType()),), required=("query",))
APP_EVENTS = TopicSpec("app_event", (("type", "type", T.StringType()),
                                     ("source", "source", T.StringType())))
BOOKMARKS = TopicSpec("bookmark", (("action", "action", T.StringType()),
                                   ("relevant", "relevant", T.BooleanType()),
                                   ("userMade", "user_made", T.BooleanType())),
                      client_time=False)

SPECS = {s.kind: s for s in (VISITS, KEYSTROKES, QUERIES, APP_EVENTS, BOOKMARKS)}

# Default table (topic export) name of each kind.
TABLE_OF_KIND = {"visit": "visitedlinks", "bookmark": "bookmarks", "keystroke": "keystrokes",
                 "query": "search_queries", "app_event": "app_events"}


def _body_schema(spec: TopicSpec) -> T.StructType:
    common = [T.StructField("url", T.StringType()), T.StructField("userId", T.StringType()),
              T.StructField("studyId", T.StringType())]
    extra = [T.StructField(name, typ) for name, _, typ in spec.fields]
    envelope = T.StructType(common + extra + [T.StructField("localTimeStamp", T.LongType())])
    flat = common + extra + [T.StructField("localTimestamp", T.DoubleType())]
    return T.StructType([T.StructField("payload", envelope)] + flat
                        + [T.StructField("_corrupt", T.StringType())])


def is_whole_json(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing before or after it."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported topic table (parquet with Kafka's columns)."""
    return spark.read.parquet(path)


def parse_topic(raw: DataFrame, spec: TopicSpec) -> DataFrame:
    """All non-tombstone rows with decoded columns, ``valid`` and ``reason``.

    Narrow (no shuffle): one JSON parse per row. Copies are not removed here.
    """
    body = F.from_json(F.col("value"), _body_schema(spec),
                       {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    parsed = raw.where(F.col("value").isNotNull()).withColumn("_j", body)
    env = F.col("_j.payload").isNotNull()

    def field(name: str) -> Column:
        return F.when(env, F.col(f"_j.payload.{name}")).otherwise(F.col(f"_j.{name}"))

    record_ms = epoch_ms("timestamp")
    if spec.client_time:
        event_ms = F.when(env, F.col("_j.payload.localTimeStamp")).otherwise(
            F.col("_j.localTimestamp").try_cast("long"))
    else:
        event_ms = record_ms
    out = parsed.select(
        "topic", "partition", "offset", "key", "value",
        F.coalesce(F.col("key"), field("userId")).alias("user_id"),
        field("studyId").alias("study_id"),
        field("url").alias("url"),
        event_ms.alias("event_ms"),
        record_ms.alias("record_ms"),
        *[field(name).alias(out_name) for name, out_name, _ in spec.fields],
        F.col("_j._corrupt").alias("_corrupt"),
        env.alias("_env"),
    )
    unparsed = (F.col("_corrupt").isNotNull() & F.col("url").isNull()
                & F.col("user_id").isNull() & F.col("event_ms").isNull())
    checks = [(unparsed | ~is_whole_json("value"), "value is not a JSON object")]
    if spec.client_time:
        checks.append((F.col("event_ms").isNull() & F.col("_env"),
                       "envelope time missing or not a JSON integer"))
        checks.append((F.col("event_ms").isNull(), "flat time missing or not a number"))
    checks.append((F.col("url").isNull(), "url is null"))
    checks.append((F.col("user_id").isNull(), "user id is null"))
    for name in spec.required:
        checks.append((F.col(name).isNull(), f"{name} is null"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def decoded_columns(spec: TopicSpec) -> list[str]:
    base = ["user_id", "study_id", "url", "event_ms"]
    if spec.client_time:
        base.append("record_ms")
    base += ["partition", "offset"]
    return base + [out_name for _, out_name, _ in spec.fields]


def decoded_schema(spec: TopicSpec) -> T.StructType:
    """Schema of the decoded rows of one topic."""
    types = {"user_id": T.StringType(), "study_id": T.StringType(), "url": T.StringType(),
             "event_ms": T.LongType(), "record_ms": T.LongType(), "partition": T.IntegerType(),
             "offset": T.LongType()}
    types.update({out: typ for _, out, typ in spec.fields})
    return T.StructType([T.StructField(c, types[c]) for c in decoded_columns(spec)])


def decode_topic(raw: DataFrame, spec: TopicSpec, on_error: str = "quarantine") -> DataFrame:
    """Valid records of one topic as typed rows, each (partition, offset) once.

    ``on_error="quarantine"`` (the default) leaves invalid records to
    :func:`quarantine_topic`; ``on_error="fail"`` stops the job at the first one,
    naming its coordinates and the reason.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    parsed = parse_topic(raw, spec)
    if on_error == "fail":
        message = F.concat(F.lit("invalid record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                           F.lit("/"), F.col("offset").cast("string"), F.lit(": "), F.col("reason"))
        parsed = parsed.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(message).cast("boolean")))
    parsed = parsed.where("valid")
    return parsed.dropDuplicates(["partition", "offset"]).select(*decoded_columns(spec))


def quarantine_topic(raw: DataFrame, spec: TopicSpec) -> DataFrame:
    """Invalid non-tombstone records of one topic, each (topic, partition, offset) once."""
    bad = parse_topic(raw, spec).where(~F.col("valid"))
    return bad.dropDuplicates(COORDS).select(
        "topic", "partition", "offset", "key", "value", "record_ms", "reason")


def quarantine_bad_records(raws: dict[str, DataFrame]) -> DataFrame:
    """Invalid records of several topics, keyed by kind (``visit``, ``bookmark``, ...)."""
    parts = [quarantine_topic(raw, SPECS[kind]) for kind, raw in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) for the decoding rules, over the raw topic tables -----------

_SQL_FIELD = {T.StringType(): "json_extract_string({doc}, '{path}')",
              T.BooleanType(): "CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' "
                               "THEN json_extract({doc}, '{path}')::BOOLEAN END",
              T.IntegerType(): "CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
                               "THEN TRY_CAST(json_extract({doc}, '{path}') AS INTEGER) END"}


def _sql_pick(typ, name: str) -> str:
    env = _SQL_FIELD[typ].format(doc="_doc", path=f"$.payload.{name}")
    flat = _SQL_FIELD[typ].format(doc="_doc", path=f"$.{name}")
    return f"CASE WHEN _env THEN {env} ELSE {flat} END"


def parsed_topic_sql(kind: str) -> str:
    """A DuckDB CTE body: every distinct non-tombstone record of a topic, decoded,
    with ``_valid``. Used as an independent statement of the decoding rules."""
    spec = SPECS[kind]
    table = TABLE_OF_KIND[kind]
    if spec.client_time:
        time_sql = ("CASE WHEN _env THEN (CASE WHEN json_type(_doc, '$.payload.localTimeStamp') "
                    "IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(_doc, '$.payload.localTimeStamp') AS BIGINT) END) "
                    "ELSE (CASE WHEN json_type(_doc, '$.localTimestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                    "THEN TRY_CAST(trunc(json_extract(_doc, '$.localTimestamp')::DOUBLE) AS BIGINT) END) END")
    else:
        time_sql = "epoch_ms(timestamp)"
    extras = ",\n      ".join(f"{_sql_pick(typ, name)} AS {out}" for name, out, typ in spec.fields)
    required = "".join(f" AND {c} IS NOT NULL" for c in spec.required)
    time_req = " AND event_ms IS NOT NULL" if spec.client_time else ""
    return f"""
  SELECT *, (_obj AND url IS NOT NULL AND user_id IS NOT NULL{time_req}{required}) AS _valid FROM (
    SELECT topic, partition, "offset", key, value, epoch_ms(timestamp) AS record_ms, _obj, _env,
      coalesce(key, {_sql_pick(T.StringType(), 'userId')}) AS user_id,
      {_sql_pick(T.StringType(), 'studyId')} AS study_id,
      {_sql_pick(T.StringType(), 'url')} AS url,
      {time_sql} AS event_ms,
      {extras}
    FROM (
      SELECT *, coalesce(json_type(_doc, '$.payload') = 'OBJECT', false) AS _env FROM (
        SELECT *, coalesce(json_type(_doc) = 'OBJECT', false) AS _obj FROM (
          SELECT *, CASE WHEN json_valid(value) THEN value END AS _doc FROM (
            SELECT DISTINCT ON (topic, partition, "offset") * FROM {table} WHERE value IS NOT NULL
            ORDER BY topic, partition, "offset")))))"""


def decoded_topic_sql(kind: str) -> str:
    """DuckDB query for the valid decoded rows of one topic."""
    cols = ", ".join(f'"{c}"' if c == "offset" else c for c in decoded_columns(SPECS[kind]))
    return f"SELECT {cols} FROM ({parsed_topic_sql(kind)}) WHERE _valid"


def decoded_ctes_sql() -> str:
    """``WITH`` clause naming the valid rows of all five topics ``decoded_<kind>``."""
    parts = [f"decoded_{kind} AS ({decoded_topic_sql(kind)})" for kind in SPECS]
    return "WITH " + ",\n".join(parts)


QUARANTINE_BAD_RECORDS_SQL_BODY = " UNION ALL ".join(
    f"SELECT topic, partition, \"offset\", key, value, record_ms FROM ({parsed_topic_sql(kind)}) WHERE NOT _valid"
    for kind in SPECS)
