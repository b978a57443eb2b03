"""The conference data model: tables, keys, required columns, limits and references.

Only metadata lives here; operators receive it as plain arguments, so the same operators
serve any schema.  Text limits are counted in Unicode code points after trailing spaces
are removed, which is how a ``varchar(n)`` column tolerates padding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()

FEEDBACK = T.ArrayType(
    T.StructType(
        [
            T.StructField("participant_id", L),
            T.StructField("comment", S),
            T.StructField("posted_at", TS),
        ]
    )
)


@dataclass(frozen=True)
class Table:
    """One table: its columns in order, its key, required columns and text limits."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    limits: tuple[tuple[str, int], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


@dataclass(frozen=True)
class Reference:
    """A foreign key ``child.column -> parent.parent_column`` and its referential actions."""

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"
    on_update: str = "restrict"


@dataclass(frozen=True)
class Model:
    tables: dict[str, Table] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()

    def table(self, name: str) -> Table:
        return self.tables[name]

    def children(self, parent: str) -> list[Reference]:
        return [r for r in self.references if r.parent == parent]


def _t(name, columns, key, required=(), limits=()):
    return Table(name, tuple(columns), tuple(key), tuple(required), tuple(limits))


_PERSON = [("first_name", S), ("street_no", I), ("last_name", S), ("email", S), ("title", S), ("institution", S)]
_PERSON_LIMITS = [("first_name", 30), ("last_name", 30), ("email", 30), ("title", 30), ("institution", 30)]

TABLES = {
    t.name: t
    for t in [
        _t(
            "venue",
            [("venue_id", L), ("street", S), ("street_no", I), ("city", S)],
            ["venue_id"],
            ["venue_id", "street", "street_no", "city"],
            [("street", 30), ("city", 30)],
        ),
        _t(
            "coordinator",
            [("coordinator_id", L), ("first_name", S), ("last_name", S), ("birth_date", D)],
            ["coordinator_id"],
            ["coordinator_id", "first_name", "last_name", "birth_date"],
            [("first_name", 30), ("last_name", 30)],
        ),
        _t(
            "participant",
            [("participant_id", L)] + _PERSON + [("birth_date", D), ("registered_at", TS)],
            ["participant_id"],
            ["participant_id", "first_name", "street_no", "last_name"],
            _PERSON_LIMITS,
        ),
        _t(
            "organizer",
            [("organizer_id", L)]
            + _PERSON
            + [("committee_id", L), ("committee_kind", S), ("committee_name", S)],
            ["organizer_id"],
            ["organizer_id", "first_name", "street_no", "last_name", "committee_id"],
            _PERSON_LIMITS + [("committee_kind", 2), ("committee_name", 30)],
        ),
        _t("funder", [("funder", S), ("budget", L)], ["funder"], ["funder"], [("funder", 30)]),
        _t(
            "conference",
            [
                ("conference_id", L),
                ("sponsor", S),
                ("description", S),
                ("funder", S),
                ("cost", L),
                ("start_date", D),
                ("end_date", D),
                ("venue_id", L),
                ("requested_at", TS),
            ],
            ["conference_id"],
            ["conference_id", "description", "funder", "cost", "start_date", "end_date", "venue_id"],
            [("description", 100), ("sponsor", 30), ("funder", 30)],
        ),
        _t(
            "conf_session",
            [
                ("session_id", L),
                ("session_date", D),
                ("start_time", S),
                ("conference_id", L),
                ("coordinator_id", L),
            ],
            ["session_id"],
            ["session_id", "session_date", "start_time", "conference_id", "coordinator_id"],
        ),
        _t(
            "talk",
            [("talk_id", L), ("abstract", S), ("session_id", L), ("cost", L), ("feedback", FEEDBACK)],
            ["talk_id"],
            ["talk_id", "abstract", "session_id"],
            [("abstract", 100)],
        ),
        _t(
            "extra",
            [
                ("extra_id", L),
                ("is_social", S),
                ("is_break", S),
                ("session_id", L),
                ("description", S),
                ("extra_cost", L),
            ],
            ["extra_id"],
            ["extra_id", "session_id", "description"],
            [("is_social", 2), ("is_break", 2), ("description", 30)],
        ),
        _t(
            "admission",
            [
                ("session_id", L),
                ("participant_id", L),
                ("is_special", S),
                ("is_keynote", S),
                ("admitted_at", TS),
            ],
            ["session_id", "participant_id"],
            ["session_id", "participant_id", "is_special", "is_keynote"],
            [("is_special", 2), ("is_keynote", 2)],
        ),
        _t(
            "management",
            [("conference_id", L), ("organizer_id", L)],
            ["conference_id", "organizer_id"],
            ["conference_id", "organizer_id"],
        ),
        _t(
            "hosting",
            [("conference_id", L), ("venue_id", L)],
            ["conference_id", "venue_id"],
            ["conference_id", "venue_id"],
        ),
    ]
}

# Foreign keys with their referential actions (restrict unless marked cascade).
REFERENCES = (
    Reference("conference", "venue_id", "venue", "venue_id"),
    Reference("hosting", "venue_id", "venue", "venue_id"),
    Reference("conf_session", "conference_id", "conference", "conference_id", "cascade", "restrict"),
    Reference("management", "conference_id", "conference", "conference_id"),
    Reference("hosting", "conference_id", "conference", "conference_id", "cascade", "cascade"),
    Reference("conf_session", "coordinator_id", "coordinator", "coordinator_id", "cascade", "cascade"),
    Reference("talk", "session_id", "conf_session", "session_id"),
    Reference("extra", "session_id", "conf_session", "session_id"),
    Reference("admission", "session_id", "conf_session", "session_id"),
    Reference("admission", "participant_id", "participant", "participant_id", "cascade", "cascade"),
    Reference("management", "organizer_id", "organizer", "organizer_id", "cascade", "cascade"),
)

CONFERENCES = Model(TABLES, REFERENCES)

# Valid committee kinds: scientific and local, compared case-sensitively.
COMMITTEE_KINDS = ("sc", "lo")

# Declared numeric ranges: (table, column, rule name, lower bound, upper bound); None is open.
RANGES = (
    ("conference", "cost", "cost_not_negative", 0, None),
    ("venue", "street_no", "street_no_positive", 1, None),
    ("venue", "street_no", "street_no_valid", 1, 999),
)

# Tables in load order: parents before children.
LOAD_ORDER = (
    "venue",
    "coordinator",
    "participant",
    "funder",
    "organizer",
    "conference",
    "conf_session",
    "management",
    "hosting",
    "talk",
    "extra",
    "admission",
)
