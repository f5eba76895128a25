"""The normalized model: eight tables and the constraints between them.

    main_table(id) -+- item_description(identifier) -+- obj_type
                    |                                +- physical_description
                    |                                +- history
                    +- media(media_id) --- media_resource
                    +- origin

Constraints are not enforced when the tables are built; `vitrine.plans.screening` applies them.
"""

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from vitrine.plans.artifacts import Level
from vitrine.plans.table import ModelTable, lowercase_aliases
from vitrine.schema import MEDIA_FIELDS, struct_of


@dataclass(frozen=True, eq=False)
class NormalizedTable(ModelTable):
    """A model table with relational constraints.

    Attributes:
        primary_key: the unique, non-null column, if any.
        parent: the referenced table; the foreign key has the same name as its primary key.
        int32_columns: the columns that are stored as 32-bit integers.
    """

    primary_key: str | None = None
    parent: "NormalizedTable | None" = None
    int32_columns: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        """The schema of the loaded table, with `int32_columns` narrowed to 32-bit integers."""
        types = {column.name: column.dataType for column in self.schema}
        return struct_of(**types | dict.fromkeys(self.int32_columns, IntegerType()))

    @property
    def foreign_key(self) -> str | None:
        """The column that references the parent table, if any."""
        return self.parent.primary_key if self.parent else None

    @property
    def required(self) -> list[str]:
        """The NOT NULL columns: all except the foreign key."""
        return [name for name in self.columns if name != self.foreign_key]

    @property
    def may_lack(self) -> list[str]:
        """The required columns that can still contain nulls after the table is built."""
        if self.drops_incomplete:
            return []
        return [name for name in self.required if name not in self.keys]


HEADER_COLUMNS = (
    "id",
    "unitcode",
    "type",
    "url",
    "hash",
    "docsignature",
    "timestamp",
    "lasttimeupdated",
)

MAIN_TABLE = NormalizedTable(
    "main_table",
    Level.RECORD,
    inherited=HEADER_COLUMNS,
    types={"timestamp": TimestampNTZType(), "lasttimeupdated": LongType()},
    drops_incomplete=False,
    primary_key="id",
)

ITEM_DESCRIPTION = NormalizedTable(
    "item_description",
    Level.RECORD,
    inherited=("identifier", "id", "credit_line", "data_source", "restriction_rights"),
    drops_incomplete=False,
    primary_key="identifier",
    parent=MAIN_TABLE,
)

# Despite its name, this table holds the notes.
OBJ_TYPE = NormalizedTable(
    "obj_type",
    Level.NOTES,
    keys={"obj_id": Level.NOTES},
    inherited=("identifier",),
    fields={"object_description_type": "label", "object_description": "content"},
    primary_key="obj_id",
    parent=ITEM_DESCRIPTION,
)

PHYSICAL_DESCRIPTION = NormalizedTable(
    "physical_description",
    Level.PHYSICAL,
    keys={"pd_id": Level.PHYSICAL},
    inherited=("identifier",),
    fields={"description_type": "label", "description": "content"},
    drops_incomplete=False,
    primary_key="pd_id",
    parent=ITEM_DESCRIPTION,
)

# Makers, owners and other names; `type` is their role.
HISTORY = NormalizedTable(
    "history",
    Level.NAMES,
    keys={"history_id": Level.NAMES},
    inherited=("identifier",),
    fields={"type": "label", "description": "content"},
    primary_key="history_id",
    parent=ITEM_DESCRIPTION,
)

MEDIA = NormalizedTable(
    "media",
    Level.MEDIA,
    keys={"media_id": Level.MEDIA},
    inherited=("id",),
    fields=lowercase_aliases(*MEDIA_FIELDS),
    needs_columns=("type",),
    primary_key="media_id",
    parent=MAIN_TABLE,
)

# A resource is kept even if its parent media element is incomplete, so orphan rows are possible.
MEDIA_RESOURCE = NormalizedTable(
    "media_resource",
    Level.RESOURCES,
    keys={"resource_id": Level.RESOURCES, "media_id": Level.MEDIA},
    fields=lowercase_aliases("label", "width", "height", "url"),
    types={"width": LongType(), "height": LongType()},
    primary_key="resource_id",
    parent=MEDIA,
    int32_columns=("width", "height"),
)

ORIGIN = NormalizedTable(
    "origin",
    Level.RECORD,
    inherited=("id", "location_type", "location"),
    parent=MAIN_TABLE,
)

# Tables in each tier reference only the previous tier.
DEPENDENCY_TIERS = (
    (MAIN_TABLE,),
    (ITEM_DESCRIPTION, MEDIA, ORIGIN),
    (OBJ_TYPE, PHYSICAL_DESCRIPTION, HISTORY, MEDIA_RESOURCE),
)
TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
LEVELS = tuple(dict.fromkeys(table.level for table in TABLES))
