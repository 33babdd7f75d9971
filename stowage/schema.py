"""Declared schemas and integrity rules of the storage inventory.

Three entity tables (photo, disk, ram) and two link tables (photo_on_disk,
ram_on_disk), plus the two input logs (change_requests, lookups).  Every
reader in the package uses these declarations instead of inferring a schema,
so a file whose columns or types drift fails loudly at read time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PHOTO = "photo"
DISK = "disk"
RAM = "ram"
PHOTO_ON_DISK = "photo_on_disk"
RAM_ON_DISK = "ram_on_disk"
CHANGE_REQUESTS = "change_requests"
LOOKUPS = "lookups"

ENTITY_TABLES = (PHOTO, DISK, RAM)
LINK_TABLES = (PHOTO_ON_DISK, RAM_ON_DISK)
INVENTORY_TABLES = ENTITY_TABLES + LINK_TABLES


PHOTO_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("disk_size_needed", T.IntegerType()),
])

DISK_SCHEMA = T.StructType([
    T.StructField("disk_id", T.LongType()),
    T.StructField("manufacturing_company", T.StringType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("free_space", T.IntegerType()),
    T.StructField("cost_per_byte", T.IntegerType()),
])

RAM_SCHEMA = T.StructType([
    T.StructField("ram_id", T.LongType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("company", T.StringType()),
])

PHOTO_ON_DISK_SCHEMA = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("disk_id", T.LongType()),
])

RAM_ON_DISK_SCHEMA = T.StructType([
    T.StructField("ram_id", T.LongType()),
    T.StructField("disk_id", T.LongType()),
])

CHANGE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("call", T.StringType()),
    T.StructField("photo", PHOTO_SCHEMA),
    T.StructField("disk", DISK_SCHEMA),
    T.StructField("ram", RAM_SCHEMA),
    T.StructField("disk_id", T.LongType()),
    T.StructField("ram_id", T.LongType()),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("entity", T.StringType()),
    T.StructField("key_id", T.LongType()),
])


@dataclass(frozen=True)
class Check:
    """A range rule on one column: value > 0 (strict) or value >= 0."""

    column: str
    strict: bool

    def describe(self) -> str:
        return f"{self.column} {'>' if self.strict else '>='} 0"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableDecl:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    is_link: bool = False
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))


# The eight range checks of the inventory: ids and speed, cost and RAM size are
# strictly positive; photo size and free space may be zero.
PHOTO_CHECKS = (Check("photo_id", True), Check("disk_size_needed", False))
DISK_CHECKS = (Check("disk_id", True), Check("speed", True), Check("free_space", False),
               Check("cost_per_byte", True))
RAM_CHECKS = (Check("ram_id", True), Check("size", True))

TABLES: dict[str, TableDecl] = {
    PHOTO: TableDecl(PHOTO, PHOTO_SCHEMA, ("photo_id",), tuple(PHOTO_SCHEMA.fieldNames()),
                     PHOTO_CHECKS),
    DISK: TableDecl(DISK, DISK_SCHEMA, ("disk_id",), tuple(DISK_SCHEMA.fieldNames()), DISK_CHECKS),
    RAM: TableDecl(RAM, RAM_SCHEMA, ("ram_id",), tuple(RAM_SCHEMA.fieldNames()), RAM_CHECKS),
    # Link tables: the source declares no key and no NOT NULL; we require both ids
    # and treat the pair as the key, so a repeated pair cannot double-count.
    PHOTO_ON_DISK: TableDecl(
        PHOTO_ON_DISK, PHOTO_ON_DISK_SCHEMA, ("photo_id", "disk_id"), ("photo_id", "disk_id"), (),
        (ForeignKey("photo_id", PHOTO, "photo_id"), ForeignKey("disk_id", DISK, "disk_id")), True),
    RAM_ON_DISK: TableDecl(
        RAM_ON_DISK, RAM_ON_DISK_SCHEMA, ("ram_id", "disk_id"), ("ram_id", "disk_id"), (),
        (ForeignKey("ram_id", RAM, "ram_id"), ForeignKey("disk_id", DISK, "disk_id")), True),
}

SCHEMAS: dict[str, T.StructType] = {name: d.schema for name, d in TABLES.items()}
SCHEMAS[CHANGE_REQUESTS] = CHANGE_REQUESTS_SCHEMA
SCHEMAS[LOOKUPS] = LOOKUPS_SCHEMA

# The change interface: every call kind and the argument each one reads.
ADD_PHOTO = "add_photo"
DELETE_PHOTO = "delete_photo"
ADD_DISK = "add_disk"
DELETE_DISK = "delete_disk"
ADD_RAM = "add_ram"
DELETE_RAM = "delete_ram"
ADD_DISK_AND_PHOTO = "add_disk_and_photo"
ADD_PHOTO_TO_DISK = "add_photo_to_disk"
REMOVE_PHOTO_FROM_DISK = "remove_photo_from_disk"
ADD_RAM_TO_DISK = "add_ram_to_disk"
REMOVE_RAM_FROM_DISK = "remove_ram_from_disk"

CALLS = (ADD_PHOTO, DELETE_PHOTO, ADD_DISK, DELETE_DISK, ADD_RAM, DELETE_RAM, ADD_DISK_AND_PHOTO,
         ADD_PHOTO_TO_DISK, REMOVE_PHOTO_FROM_DISK, ADD_RAM_TO_DISK, REMOVE_RAM_FROM_DISK)

# Call outcomes.
OK = "OK"
NOT_EXISTS = "NOT_EXISTS"
ALREADY_EXISTS = "ALREADY_EXISTS"
BAD_PARAMS = "BAD_PARAMS"
