"""Table definitions, declared once.

Every job derives what it needs from a :class:`TableSpec`: the column order and types
of the source extract, the primary key, the stamp column that watermark loads read,
the NOT NULL and length rules, the CHECK rules and the foreign keys.  The source,
target and staging schemas are all derived from the same declaration, so they cannot
drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Name of the operation tag column on a staged change batch.
TAG = "CDC_Operation"


@dataclass(frozen=True)
class Check:
    """A declared CHECK rule: ``predicate`` is a Spark SQL boolean over one column."""

    name: str
    column: str
    predicate: str


@dataclass(frozen=True)
class ForeignKey:
    """``child_table.column`` must name an existing ``parent_table.parent_column``."""

    name: str
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """One replicated table.

    ``name`` is the table's name in the checkpoint table (``Customers``),
    ``csv_kind`` the prefix of its dropped CSV files (``customers``).
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    csv_kind: str
    modified_col: str = "ModifiedDate"
    nullable: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        """The single key column; composite keys use :attr:`keys`."""
        if len(self.keys) != 1:
            raise ValueError(f"{self.name} has a composite key {self.keys}")
        return self.keys[0]

    @property
    def payload_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def not_null(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    @property
    def staging_schema(self) -> T.StructType:
        """The table's columns plus the nullable operation tag (``I``, ``U``, ``D`` or NULL)."""
        return T.StructType(list(self.schema.fields) + [T.StructField(TAG, T.StringType(), True)])

    @property
    def changelog_schema(self) -> T.StructType:
        """Change log layout: position, order within the commit, operation code, commit time, row image."""
        return T.StructType(
            [
                T.StructField("lsn", T.BinaryType(), True),
                T.StructField("seq", T.LongType(), True),
                T.StructField("op", T.IntegerType(), True),
                T.StructField("commit_ts", T.TimestampNTZType(), True),
            ]
            + list(self.schema.fields)
        )


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_ID = T.LongType()
_TEXT = T.StringType()
_STAMP = T.TimestampNTZType()

CUSTOMERS = TableSpec(
    name="Customers",
    schema=_schema(
        ("CustomerID", _ID),
        ("CustomerName", _TEXT),
        ("Email", _TEXT),
        ("City", _TEXT),
        ("State", _TEXT),
        ("ModifiedDate", _STAMP),
    ),
    keys=("CustomerID",),
    csv_kind="customers",
    nullable=("Email", "City", "State"),
    # Declared text limits, in characters.
    max_lengths={"CustomerName": 100, "Email": 150, "City": 100, "State": 100},
)

PRODUCTS = TableSpec(
    name="Products",
    schema=_schema(
        ("ProductID", _ID),
        ("ProductName", _TEXT),
        ("Category", _TEXT),
        ("Price", T.DecimalType(12, 2)),
        ("ModifiedDate", _STAMP),
    ),
    keys=("ProductID",),
    csv_kind="products",
    nullable=("Category",),
    max_lengths={"ProductName": 150, "Category": 100},
    checks=(Check("price_nonnegative", "Price", "Price >= 0"),),
)

ORDERS = TableSpec(
    name="Orders",
    schema=_schema(
        ("OrderID", _ID),
        ("CustomerID", _ID),
        ("OrderDate", _STAMP),
        ("Status", _TEXT),
        ("TotalAmount", T.DecimalType(14, 2)),
        ("ModifiedDate", _STAMP),
    ),
    keys=("OrderID",),
    csv_kind="orders",
    max_lengths={"Status": 30},
    checks=(Check("total_nonnegative", "TotalAmount", "TotalAmount >= 0"),),
    foreign_keys=(ForeignKey("fk_orders_customer", "CustomerID", "Customers", "CustomerID"),),
)

ORDER_ITEMS = TableSpec(
    name="OrderItems",
    schema=_schema(
        ("OrderItemID", _ID),
        ("OrderID", _ID),
        ("ProductID", _ID),
        ("Quantity", T.IntegerType()),
        ("UnitPrice", T.DecimalType(12, 2)),
        ("ModifiedDate", _STAMP),
    ),
    keys=("OrderItemID",),
    csv_kind="order_items",
    checks=(
        Check("quantity_positive", "Quantity", "Quantity > 0"),
        Check("unitprice_nonnegative", "UnitPrice", "UnitPrice >= 0"),
    ),
    foreign_keys=(
        ForeignKey("fk_lines_order", "OrderID", "Orders", "OrderID"),
        ForeignKey("fk_lines_product", "ProductID", "Products", "ProductID"),
    ),
)

#: The replicated tables in the order the loads visit them.
ALL_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}
BY_CSV_KIND: dict[str, TableSpec] = {s.csv_kind: s for s in ALL_TABLES}


def spec_for(name: str) -> TableSpec:
    try:
        return BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(BY_NAME)}") from None
