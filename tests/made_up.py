"""Synthetic test data: record builders and deliberately dirty input tables."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.schema import LABELLED_LISTS
from vitrine.sources.tables import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 1, 7)


def make_arrow_table(table: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def write_table(path: Path, table: str, rows) -> None:
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables, empty where no rows are given, and return their folder."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def entries(label, *contents):
    return [{"label": label, "content": content} for content in contents]


def file(url, **changes):
    size = {"width": 40, "height": 30, "dimensions": "40x30"}
    return {"label": "Large", "url": url, **size} | changes


def picture(name, *resources, **changes):
    fields = {"guid": f"g-{name}", "idsId": f"i-{name}", "thumbnail": f"t-{name}"}
    return {
        "type": "Images",
        **fields,
        "content": f"m-{name}",
        "resources": list(resources),
    } | changes


def record(key, **changes):
    """Build a fully populated record. `changes` overrides header or list fields by name."""
    header = {
        "id": f"id-{key}",
        "unitCode": "U",
        "type": "object",
        "url": f"catalog:{key}",
        "hash": f"h-{key}",
        "docSignature": f"s-{key}",
        "timestamp": 1_650_000_000,
        "lastTimeUpdated": 1_640_000_000,
        "title": f"Title {key}",
    }
    freetext = {
        "identifier": entries("No", f"A-{key}"),
        "creditLine": entries("Credit", "Purchase"),
        "dataSource": entries("Source", "Hall"),
        "objectRights": entries("Rights", "Open"),
        "notes": entries("Summary", f"note {key}"),
        "physicalDescription": entries("Materials", "Wool"),
        "name": entries("Maker", "Kit's Works"),
        "setName": entries("Set", "Clothing"),
    }
    media = {"media": [picture(key, file(f"u-{key}"))]}
    indexed = {
        "geoLocation": [{"L2": {"type": "Country", "content": "Peru"}}],
        "object_type": ["Hats"],
        "place": ["Peru"],
        "usage_flag": ["open"],
    }
    for name, value in changes.items():
        (section,) = (
            section for section in (header, freetext, media, indexed) if name in section
        )
        section[name] = value
    content = {
        "freetext": freetext,
        "descriptiveNonRepeating": {"online_media": media},
        "indexedStructured": indexed,
    }
    return header | {"content": content}


def make_catalogue_rows(records, file_key="a.txt"):
    return [
        {"file_key": file_key, "line_no": n, **row}
        for n, row in enumerate(records, start=1)
    ]


def lines(texts, file_key="a.txt"):
    texts = [text if isinstance(text, str) else json.dumps(text) for text in texts]
    return [
        {"file_key": file_key, "line_no": n, "line": t}
        for n, t in enumerate(texts, start=1)
    ]


def make_object_rows(bodies):
    return [
        {"object_key": key, "last_modified": BASE_TIMESTAMP, "body": bodies[key]}
        for key in bodies
    ]


def to_json_lines(records):
    return "".join(f"{json.dumps(row)}\n" for row in records).encode()


def make_delivery(delivery_id, row, hours=0):
    return {
        "delivery_id": delivery_id,
        "received_at": BASE_TIMESTAMP + timedelta(hours=hours),
        **row,
    }


def make_request(request_id, identifier, media_url, hours=0):
    return {
        "request_id": request_id,
        "requested_at": BASE_TIMESTAMP + timedelta(hours=hours),
        "identifier": identifier,
        "media_url": media_url,
    }


class DirtyRecordGenerator:
    """Generate random records with nulls at every level, edge-case strings and duplicate keys."""

    TEXTS = (
        "",
        " ",
        "O'Dell ’x’",
        'a "b"\nc\\',
        "Wool",
        "wool",
        "Wool ",
        "￮",
        "😀" * 251,
        "é",
    )
    LONG_TEXTS = ("é" * 5_000, "é" * 5_001, "x" * 10_001)
    LABELS = ("Materials", "Size", "Weight", "size", "", "Maker")
    SIZES = (40, 30, 1200, 0, -5, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**63 - 1)
    TIMES = (253_402_300_799, 253_402_300_800, -62_135_596_800, -62_135_596_801, -1)
    BAD_LINES = (
        "",
        " \t\r",
        '{"id": "cut',
        "null",
        "[{}]",
        "7",
        "{} {}",
        "{}",
        '{"timestamp": "1"}',
        '{"content": {"freetext": {"notes": ["x"]}}}',
        '{"title": 12, "version": 1, "published": true}\r',
        '{"published": "true", "extra": {"deep": [[null, 1.5]]}}',
    )

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values):
        return self.random.choice(values)

    def maybe(self, value, null_rate=0.04):
        return None if self.random.random() < null_rate else value

    def rarely(self, edge_cases, default):
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def gappy(self, **fields):
        return self.maybe(
            {name: self.maybe(value) for name, value in fields.items()}, 0.03
        )

    def several(self, factory, sizes=(0, 1, 1, 1, 2, 2, 2, 3)):
        return [factory() for _ in range(self.pick(sizes))]

    def key(self, prefix, cardinality):
        base_key = f"{prefix}{self.random.randrange(cardinality)}"
        return self.rarely(("", f"{base_key} ", base_key.lower()), base_key)

    def entry(self):
        text = self.rarely(self.LONG_TEXTS + self.TEXTS, self.pick(self.TEXTS))
        return self.gappy(label=self.pick(self.LABELS), content=text)

    def file(self):
        width = self.rarely(self.SIZES, 40)
        height = self.pick(self.SIZES[:3] * 6 + self.SIZES)
        return self.gappy(**file(self.key("U", 900), width=width, height=height))

    def picture(self):
        return self.gappy(**picture(self.key("G", 2_500), *self.several(self.file)))

    def record(self):
        freetext = {name: self.several(self.entry) for name in LABELLED_LISTS}
        freetext["identifier"] = self.several(
            lambda: self.gappy(label="No", content=self.key("A", 300))
        )
        indexed = {
            name: self.several(lambda: self.maybe(self.pick(self.LABELS)))
            for name in ("object_type", "place", "usage_flag")
        }
        indexed["geoLocation"] = self.several(
            lambda: self.gappy(
                L2=self.gappy(type="Country", content=self.pick(self.TEXTS))
            )
        )
        header = {
            "id": self.key("R", 400),
            "unitCode": self.pick(("TECH", "tech", "", "007", "a/b=c%20")),
            "type": "object",
            "url": "catalog:x",
            "hash": self.pick("abc"),
            "docSignature": self.key("S", 50),
            "timestamp": self.rarely(self.TIMES, 1_650_000_000),
            "lastTimeUpdated": self.pick(
                (0, 1, 1_703_980_799, 1_703_980_800, 1_704_585_600)
            ),
            "title": self.pick(self.TEXTS),
            "content": self.gappy(
                freetext=self.gappy(**freetext),
                descriptiveNonRepeating=self.gappy(
                    online_media=self.gappy(media=self.several(self.picture))
                ),
                indexedStructured=self.gappy(**indexed),
            ),
        }
        return {name: self.maybe(value, 0.03) for name, value in header.items()}

    def line(self):
        json_line = json.dumps(self.record(), ensure_ascii=self.pick((True, False)))
        return self.rarely(self.BAD_LINES, json_line)

    def hours(self):
        return self.pick((0, 0, 0.0002, -0.0002, 5, 168, 400))

    def requests(self, keys):
        rows = []
        for request_id in range(300):
            identifier, url = self.pick(keys)
            identifier = self.maybe(self.rarely(("", "unknown"), identifier))
            rows.append(
                make_request(request_id, identifier, self.maybe(url, 0.3), self.hours())
            )
        return self.with_copies(rows)

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows


def generate_dirty_tables(seed):
    """Generate dirty rows for every input table, keyed by table name."""
    gen = DirtyRecordGenerator(seed)
    # Sorted by code point, which differs from UTF-16 order and from any locale's collation.
    file_names = [
        "B.txt",
        "_a.txt",
        "a b%20:c.txt",
        "a.txt",
        "a.txt.gz",
        "a_txt",
        "￮.txt",
        "😀.txt",
    ]
    records = gen.with_copies([gen.record() for _ in range(500)])
    line_numbers = gen.random.sample(range(-50, 10**6), len(records))
    deliveries = [make_delivery(i, gen.record(), gen.hours()) for i in range(400)]
    keys = list(_item_keys(records + deliveries))
    bodies = {
        f"metadata/catalog/{folder}/{name}": "\n".join(
            gen.line() for _ in range(30)
        ).encode()
        + gen.pick((b"", b"\n", b'\n{"title": "caf\xe9"}\n'))
        for folder in ("tech", "tech/drafts", "tech_archive/tech", "other")
        for name in gen.random.sample([*file_names, "index.txt", "new.txt", ""], 8)
    }
    bodies["metadata/catalog/tech/empty.txt"] = b""
    landed = []
    for name in [*file_names, "deep/er/b.txt", "txt"]:
        landed += lines(
            [*DirtyRecordGenerator.BAD_LINES, *(gen.line() for _ in range(50))],
            f"metadata/{name}",
        )
    return {
        "source_objects": make_object_rows(bodies),
        "landed_lines": landed[::-1],
        "catalog_records": [
            {"file_key": gen.pick(file_names), "line_no": line_no, **row}
            for line_no, row in zip(line_numbers, records, strict=True)
        ],
        "record_deliveries": gen.with_copies(deliveries),
        "delete_requests": gen.requests(keys),
        "lookup_requests": gen.requests(keys),
    }


def _item_keys(records):
    for row in records:
        try:
            identifier = row["content"]["freetext"]["identifier"][0]["content"]
            media = row["content"]["descriptiveNonRepeating"]["online_media"]["media"]
            yield identifier, media[0]["resources"][0]["url"]
        except (TypeError, IndexError):
            continue
