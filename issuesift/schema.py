"""Declared schemas for activity events, archive lines and the training table.

Schemas are declared rather than inferred: inference costs an extra pass over
the input and can disagree between files, which breaks unions of hourly files.
The narrow event schema also lets the JSON reader skip every field no report
uses, the JSON equivalent of column pruning.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()

LABEL = T.StructType(
    [T.StructField("name", _S), T.StructField("color", _S), T.StructField("url", _S)]
)

ISSUE = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("title", _S),
        T.StructField("body", _S),
        T.StructField("state", _S),
        T.StructField("created_at", _S),
        T.StructField("updated_at", _S),
        T.StructField("labels", T.ArrayType(LABEL)),
    ]
)

RELEASE = T.StructType(
    [
        T.StructField("tag_name", _S),
        T.StructField("author", T.StructType([T.StructField("login", _S)])),
    ]
)

FORKEE = T.StructType(
    [
        T.StructField(
            "owner",
            T.StructType([T.StructField("login", _S), T.StructField("repos_url", _S)]),
        )
    ]
)

COMMIT = T.StructType(
    [
        T.StructField("sha", _S),
        T.StructField(
            "author", T.StructType([T.StructField("name", _S), T.StructField("email", _S)])
        ),
        T.StructField("message", _S),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("issue", ISSUE),
        T.StructField("release", RELEASE),
        T.StructField("forkee", FORKEE),
        T.StructField("commits", T.ArrayType(COMMIT)),
    ]
)

# One archive event, limited to the fields the reports, profiles and
# classifiers read.  `id` stays text: archives carry it as a JSON string, and a
# numeric id is rendered as its decimal digits by the JSON reader.
EVENT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("type", _S),
        T.StructField("created_at", _S),
        T.StructField("actor", T.StructType([T.StructField("id", _L), T.StructField("login", _S)])),
        T.StructField("repo", T.StructType([T.StructField("name", _S)])),
        T.StructField("org", T.StructType([T.StructField("login", _S)])),
        T.StructField("payload", PAYLOAD),
    ]
)

# Every field an archive event line carries: the event fields above plus the
# visibility flag and the action, push and comment parts of the payload.  The
# raw events table keeps all of them.
ARCHIVE_PAYLOAD = T.StructType(
    PAYLOAD.fields
    + [
        T.StructField("action", _S),
        T.StructField("push_id", _L),
        T.StructField("size", _L),
        T.StructField(
            "comment", T.StructType([T.StructField("id", _L), T.StructField("body", _S)])
        ),
    ]
)

ARCHIVE_EVENT = T.StructType(
    [f if f.name != "payload" else T.StructField("payload", ARCHIVE_PAYLOAD) for f in EVENT.fields]
    + [T.StructField("public", T.BooleanType())]
)

# Top-level raw columns, in table order, as stored with the archive file name.
RAW_COLUMNS = ["id", "type", "created_at", "actor", "repo", "org", "payload", "source_file"]

ARCHIVE_LINE = T.StructType(
    [
        T.StructField("source_file", _S),
        T.StructField("line_no", _L),
        T.StructField("line", _S),
    ]
)

# The twenty flat, typed columns of the clean events table, in order.
CLEAN_COLUMNS = [
    "Actor_Login",
    "Actor_ID",
    "Event_CreatedAt",
    "Event_ID",
    "body",
    "Issue_CreatedAt",
    "Issue_ID",
    "Label_Color",
    "Label_Name",
    "Label_URL",
    "Issue_State",
    "title",
    "Issue_UpdatedAt",
    "Repo_Name",
    "Event_Type",
    "Release_Author_Login",
    "Release_Tag_Version",
    "Forkee_Owner_Login",
    "Forkee_Owner_repo_URL",
    "Commits_Author_Name",
]

# The stored training table: ten descriptive columns plus the row key
# (Event_ID, label_pos) that identifies an (event, label) pair.
TRAINING = T.StructType(
    [
        T.StructField("Actor_Login", _S),
        T.StructField("body", _S),
        T.StructField("Issue_CreatedAt", T.TimestampType()),
        T.StructField("Issue_ID", _L),
        T.StructField("Issue_State", _S),
        T.StructField("title", _S),
        T.StructField("Issue_UpdatedAt", T.TimestampType()),
        T.StructField("Event_Type", _S),
        T.StructField("issues", _S),
        T.StructField("label", _S),
        T.StructField("Event_ID", _L),
        T.StructField("label_pos", T.IntegerType()),
    ]
)

TRAINING_COLUMNS = [f.name for f in TRAINING.fields][:10]

# The earlier training export: the same ten columns with epoch-millisecond times.
TRAINING_EXPORT = T.StructType(
    [
        T.StructField("Actor_Login", _S),
        T.StructField("body", _S),
        T.StructField("Issue_CreatedAt", _L),
        T.StructField("Issue_ID", _L),
        T.StructField("Issue_State", _S),
        T.StructField("title", _S),
        T.StructField("Issue_UpdatedAt", _L),
        T.StructField("Event_Type", _S),
        T.StructField("issues", _S),
        T.StructField("label", _S),
    ]
)

# An unseen issue, to be classified.
NEW_ISSUE = T.StructType(
    [
        T.StructField("issue_id", _L),
        T.StructField("repo_name", _S),
        T.StructField("title", _S),
        T.StructField("body", _S),
        T.StructField("created_at", T.TimestampType()),
    ]
)
