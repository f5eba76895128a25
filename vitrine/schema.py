"""The catalogue record schema. Every field, array and array element is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field paths of a record's main sections.
FREETEXT = "content.freetext"
INDEXED = "content.indexedStructured"
MEDIA = "content.descriptiveNonRepeating.online_media.media"

# Arrays of {label, content} under content.freetext; the first four should hold one element.
SINGLE_VALUED_LISTS = ("identifier", "creditLine", "dataSource", "objectRights")
LABELLED_LISTS = (
    *SINGLE_VALUED_LISTS,
    "notes",
    "physicalDescription",
    "name",
    "setName",
)

# String fields of a media element, which represents one image. Its `resources` are the image files.
MEDIA_FIELDS = ("type", "guid", "idsId", "thumbnail", "content")

_TEXT = StringType()
_INTEGER = LongType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_LABELLED_ARRAY_TYPE = ArrayType(struct_of(label=_TEXT, content=_TEXT))
_RESOURCE_SCHEMA = struct_of(
    label=_TEXT, url=_TEXT, width=_INTEGER, height=_INTEGER, dimensions=_TEXT
)
_MEDIA_SCHEMA = struct_of(
    **dict.fromkeys(MEDIA_FIELDS, _TEXT), resources=ArrayType(_RESOURCE_SCHEMA)
)

RECORD_SCHEMA = struct_of(
    id=_TEXT,
    unitCode=_TEXT,
    type=_TEXT,
    url=_TEXT,
    hash=_TEXT,
    docSignature=_TEXT,
    timestamp=_INTEGER,
    lastTimeUpdated=_INTEGER,
    title=_TEXT,
    content=struct_of(
        freetext=struct_of(**dict.fromkeys(LABELLED_LISTS, _LABELLED_ARRAY_TYPE)),
        descriptiveNonRepeating=struct_of(
            online_media=struct_of(media=ArrayType(_MEDIA_SCHEMA))
        ),
        indexedStructured=struct_of(
            geoLocation=ArrayType(struct_of(L2=struct_of(type=_TEXT, content=_TEXT))),
            object_type=ArrayType(_TEXT),
            place=ArrayType(_TEXT),
            usage_flag=ArrayType(_TEXT),
        ),
    ),
)

# A record's source file and line. These columns determine record order and surrogate key order.
ORIGIN_SCHEMA = struct_of(file_key=_TEXT, line_no=_INTEGER)
RECORD_ORDER = tuple(ORIGIN_SCHEMA.names)

# Arrival time and delivery id of a record delivered after the initial catalogue.
DELIVERY_SCHEMA = struct_of(received_at=TimestampNTZType(), delivery_id=_INTEGER)
DELIVERY_ORDER = tuple(DELIVERY_SCHEMA.names)
