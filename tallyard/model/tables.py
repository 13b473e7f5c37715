"""Table definitions for the supply, school, staff and access datasets."""

from tallyard.model.spec import Field, TableSpec

_ROW_NO = Field("row_no", "bigint")

SUPPLIERS = TableSpec(
    "suppliers",
    (
        _ROW_NO,
        Field("sno", max_length=10),
        Field("sname", max_length=20),
        Field("status", "int"),
        Field("city", max_length=20),
    ),
    key="sno",
    row_id="row_no",
)

PARTS = TableSpec(
    "part_master",
    (
        _ROW_NO,
        Field("pno", max_length=10),
        Field("pname", max_length=20),
        Field("color", max_length=10),
        Field("weight", "int"),
    ),
    key="pno",
    row_id="row_no",
)

PROJECTS = TableSpec(
    "projects",
    (
        _ROW_NO,
        Field("jno", max_length=10),
        Field("jname", max_length=30),
        Field("city", max_length=10),
    ),
    key="jno",
    row_id="row_no",
)

SHIPMENTS = TableSpec(
    "shipments",
    (
        Field("id", "bigint", unsigned=True, generated=True),
        Field("sno", max_length=10, parent=SUPPLIERS),
        Field("pno", max_length=10, parent=PARTS),
        Field("jno", max_length=10, parent=PROJECTS),
        Field("qty", "bigint", unsigned=True),
    ),
    key="id",
    row_id="id",
)

# Change feed for shipments. Changes are applied in seq order, and rows with the same seq are duplicates.
SHIPMENT_FEED = TableSpec(
    "shipment_feed",
    (
        Field("seq", "bigint"),
        Field("stmt_no", "bigint"),
        Field("issued_at", "timestamp", required=False),
        Field("issued_by", required=False),
        Field("op", required=False),
        Field("id", "bigint", required=False),
        Field("sno", required=False),
        Field("pno", required=False),
        Field("jno", required=False),
        Field("qty", "bigint", required=False),
    ),
    key="seq",
)

CLASSES = TableSpec(
    "classes",
    (
        _ROW_NO,
        Field("classno", "bigint", unsigned=True),
        Field("cname", max_length=20, padded=True),
        Field("teacher", max_length=20, padded=True),
        Field("monitor", max_length=20, padded=True),
    ),
    key="classno",
    row_id="row_no",
)

STUDENTS = TableSpec(
    "students",
    (
        _ROW_NO,
        Field("sno", "bigint", unsigned=True),
        Field("sname", max_length=20, padded=True),
        Field("age", "bigint", offered_as="string", unsigned=True),
        Field("sex", "boolean", offered_as="int"),  # True means male
        Field("address", max_length=50, padded=True),
        Field("classno", "bigint", unsigned=True, parent=CLASSES),
    ),
    key="sno",
    row_id="row_no",
)

DEPARTMENTS = TableSpec(
    "departments",
    (
        Field("dno", "bigint"),
        Field("name", required=False),
        Field("manager", required=False),
        Field("address", required=False),
        Field("tele", required=False),
    ),
    key="dno",
    row_id="dno",
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("eno", "bigint"),
        Field("name", required=False),
        Field("age", "int", required=False),
        Field("job", required=False),
        Field("salary", "decimal(12,2)", required=False),
        Field("dno", "bigint", required=False, parent=DEPARTMENTS),
    ),
    key="eno",
    row_id="eno",
)

# One GRANT or REVOKE statement per row, applied in seq order. Rows with the same seq are duplicates.
GRANT_LOG = TableSpec(
    "grant_log",
    (
        Field("seq", "bigint"),
        Field("issued_at", "timestamp", required=False),
        Field("action", required=False),
        Field("grantor", required=False),
        Field("grantee", required=False),
        Field("objects", "array<string>", required=False),
        Field(
            "privileges",
            "array<struct<privilege:string,column_name:string>>",
            required=False,
        ),
        Field("grantable", "boolean", required=False),
    ),
    key="seq",
)

ROLE_MEMBERS = TableSpec(
    "role_members",
    (
        Field("role_name", required=False),
        Field("member", required=False),
        Field("admin_option", "boolean", required=False),
    ),
)

# Column catalog for all tables and views. A view column has one row per source column in its lineage.
OBJECT_COLUMNS = TableSpec(
    "object_columns",
    (
        Field("object_name"),
        Field("column_name"),
        Field("source_object", required=False),
        Field("source_column", required=False),
    ),
)

# Each group is in dependency order: parent tables precede the tables that reference them.
MASTER_TABLES = (SUPPLIERS, PARTS, PROJECTS)
SUPPLY_TABLES = (*MASTER_TABLES, SHIPMENTS)
SCHOOL_TABLES = (CLASSES, STUDENTS)
STAFF_TABLES = (DEPARTMENTS, EMPLOYEES)
ACCESS_TABLES = (GRANT_LOG, ROLE_MEMBERS, OBJECT_COLUMNS)
ALL_TABLES = (
    *SUPPLY_TABLES,
    SHIPMENT_FEED,
    *SCHOOL_TABLES,
    *STAFF_TABLES,
    *ACCESS_TABLES,
)
